"""Import of labeled CSV part files.  The rows are made up for the test."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql import functions as F

from sentiflow.plans import labels
from sentiflow.sources.tables import read_table

COLUMNS = labels.LABEL_FILE_COLUMNS
TEXTS = ["plain", "two\nlines", "carriage\r\nreturn", "lone\rreturn", 'say "hi", \\ "', "\\", "\\n", "a\\\"b", "  outer\t ", "007", "", None, ",", '"', " x ", "é\n\n\nü"]


def _write(path, columns, rows):
    with open(path, "w", encoding="utf-8", newline="") as file:
        out = csv.writer(file, quoting=csv.QUOTE_MINIMAL, lineterminator="\n")
        out.writerow(columns)
        out.writerows([["" if row.get(c) is None else row[c] for c in columns] for row in rows])


def test_values_and_positions_are_as_written(spark, tmp_path):
    draw, want = random.Random(1), set()
    for number, order in enumerate([[*COLUMNS, "source_tag"], ["extra", *reversed(COLUMNS)], list(COLUMNS)]):
        name = f"run_labeled_part_{number + 1}.csv"
        rows = [{**{c: draw.choice(TEXTS) for c in COLUMNS}, "comment_id": f"c{i}", "extra": "x,\n"} for i in range(700)]
        _write(tmp_path / name, order, rows)
        want |= {(name, i + 1, *(row[c] or None for c in COLUMNS)) for i, row in enumerate(rows)}
    got = [tuple(r) for r in labels.import_label_files(spark, str(tmp_path)).collect()]
    assert len(got) == 2100 and set(got) == want


def test_files_without_rows_are_reported(spark, tmp_path, caplog):
    _write(tmp_path / "a.csv", COLUMNS, [{"comment_id": "1"}])
    _write(tmp_path / "header_only.csv", COLUMNS, [])
    (tmp_path / "nothing.csv").write_text("")
    assert [r["part_file"] for r in labels.import_label_files(spark, str(tmp_path)).collect()] == ["a.csv"]
    assert "header_only.csv" in caplog.text and "nothing.csv" in caplog.text and "a.csv" not in caplog.text


def test_a_missing_column_fails(spark, tmp_path):
    _write(tmp_path / "a.csv", COLUMNS, [{"comment_id": "1"}])
    _write(tmp_path / "b.csv", COLUMNS[1:], [{"like_count": "1"}])
    with pytest.raises(ValueError, match="b.csv lacks required column.*comment_id"):
        labels.import_label_files(spark, str(tmp_path))


def test_only_empty_files(spark, tmp_path):
    _write(tmp_path / "a.csv", COLUMNS, [])
    assert labels.import_label_files(spark, str(tmp_path)).count() == 0


def test_the_merge_is_counted_while_it_is_written(spark, sf_small, tmp_path):
    report = labels.write_label_merge(spark, sf_small, str(tmp_path / "merged"))
    parts = read_table(spark, sf_small, "label_parts").where(F.col("part_file").contains(labels.LABEL_RUN))
    merged = labels.merge_first_labels(read_table(spark, sf_small, "video_comments"), parts, drop_sentinel=False)
    assert report == {
        "label_rows_before_dedupe": parts.count(), "label_rows_after_dedupe": parts.where("comment_id <> ''").select("comment_id").distinct().count(),
        "labeled_rows": merged.where("_labeled").count(), "removed_sentinel_rows": merged.where(labels.is_sentinel()).count(),
    }
    assert spark.read.parquet(str(tmp_path / "merged")).count() == merged.count() - report["removed_sentinel_rows"]
