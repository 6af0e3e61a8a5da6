"""Classifiers: held-out accuracy over the stored documents, and odd input."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from sentiflow.llm import language, quality, queries, toxicity
from sentiflow.sources.tables import read_table


def _accuracy(scored, truth, column):
    both = scored.where("held_out").join(truth.where(F.col(column).isNotNull()), "doc_id")
    return both.agg(F.avg((F.col("predicted") == F.col(column)).cast("double"))).first()[0]


def test_held_out_accuracy(spark, sf_small):
    labels = read_table(spark, sf_small, "labels")
    assert _accuracy(queries.document_quality(spark, sf_small), labels, "quality") >= 0.95
    assert _accuracy(queries.document_toxicity(spark, sf_small), labels, "toxic") >= 0.9
    named = queries.document_language(spark, sf_small).withColumn("predicted", F.col("lang_pred"))
    assert _accuracy(named, read_table(spark, sf_small, "documents").select("doc_id", "lang"), "lang") >= 0.95


def test_odd_texts_and_labels(spark):
    docs = spark.createDataFrame([(1, None, "en", 5), (2, "", "en", 5), (3, "12 !?", None, 5), (4, "you idiot " * 20_000, "en", 5), (None, "a", "de", 5)], "doc_id bigint, text string, lang string, score int")
    labels = spark.createDataFrame([(1, 1), (2, None), (4, 1), (None, 0)], "doc_id bigint, label int")
    for known in (labels, labels.limit(0)):
        for score in (quality.score_quality, toxicity.score_toxicity):
            rows = score(docs, known, docs.columns).collect()
            assert len(rows) == 5 and all(0 <= r["score"] <= 1 for r in rows)
            assert score(docs.limit(0), known).count() == 0
    rows = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, docs).collect()}
    assert rows[1] == rows[2] == rows[3] == "und" and rows[4] == "en"
    assert {r["lang_pred"] for r in language.identify(docs, docs.limit(0)).collect()} == {"und"}


def test_texts_without_letters_have_no_language(spark):
    known = spark.createDataFrame([(i, "the house and the garden", "en") for i in range(20)], "doc_id int, text string, lang string")
    docs = spark.createDataFrame([(1, "½ ² 42"), (2, None), (3, ""), (4, "12 a"), (5, "½é")], "doc_id int, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, known).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "en", 5: "en"}


def test_toxic_documents_are_found(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    truth = read_table(spark, base, "labels").where("toxic is not null")
    both = queries.document_toxicity(spark, base).where("held_out").join(truth, "doc_id")
    hits, found, toxic = both.agg(F.count_if(F.expr("toxic = 1 and predicted = 1")), F.sum("predicted"), F.sum("toxic")).first()
    assert hits / toxic >= 0.8 and hits / found >= 0.75


def test_a_shared_banner_hides_no_text(spark):
    # Made up for the test: every page has one banner and footer, the toxic ones an insult that no list has.
    draw, banner = random.Random(6), "welcome to our site and please read the rules of the house first " * 2
    texts = []
    for i in range(60):
        words = [f"{draw.choice('bcdfgh')}{draw.choice('aeiou')}{draw.randrange(999)}" for _ in range(80)]
        texts.append((float(i % 3 == 0), f"{banner} {' '.join(words[:40])} {'zorgblat' if i % 3 == 0 else ''} {' '.join(words[40:])} {banner}"))
    learned = toxicity.learn_stems(spark.createDataFrame(texts, "label double, text string"))
    assert b"zorg" in learned and b"welc" not in learned
