"""Laws of the sampling, anonymisation, approximate and language jobs over
the stored sample tables."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from sentiflow.plans import cascade, comments, labels, langid, sampling, videos
from sentiflow.sources.tables import read_table


def test_stratified_split(spark, sf_small):
    a = sampling.stratified_train_test_split(spark, sf_small).toPandas()
    b = sampling.stratified_train_test_split(spark, sf_small).toPandas()
    pop = cascade.cascade_labels(spark, sf_small).where(F.col("final_label").isNotNull()).toPandas()
    assert sorted(a.row_id) == sorted(pop.row_id)
    for label, grp in a.groupby("final_label"):
        assert abs((grp.split == "test").sum() - 0.2 * len(grp)) <= 1
    merged = a.merge(b, on="row_id")
    assert (merged.split_x == merged.split_y).all()


def test_review_sample_and_oversample(spark, sf_small):
    pop = cascade.cascade_labels(spark, sf_small).count()
    s = sampling.review_sample(spark, sf_small).toPandas()
    assert s.row_id.is_unique and abs(len(s) - 0.2 * pop) <= 1
    o = sampling.minority_oversample(spark, sf_small).toPandas()
    base = o[o.copy_no == 0]
    counts = base.final_label.value_counts()
    neg = o[o.final_label == "negative"]
    assert len(neg) == max(counts.max(), counts.get("negative", 0))
    per_row = neg.groupby("row_id").size()
    assert per_row.max() - per_row.min() <= 1
    assert (o[o.final_label != "negative"].copy_no == 0).all()


def test_first_k_per_class(spark, sf_small):
    got = sampling.first_k_per_class(spark, sf_small).toPandas()
    pop = cascade.cascade_labels(spark, sf_small).where(F.col("final_label").isNotNull()).toPandas()
    for label, grp in pop.groupby("final_label"):
        want = sorted(grp.row_id)[:3]
        assert got[got.final_label == label].sort_values("rank").row_id.tolist() == want


def test_anonymise_laws(spark, sf_small):
    raw = read_table(spark, sf_small, "video_comments").select("comment_id", "author_name", "author_id").toPandas()
    anon = comments.anonymise_authors(spark, sf_small).toPandas()
    for col in ("author_name", "author_id"):
        pairs = pd.DataFrame({"o": raw[col], "p": anon[col]}).dropna()
        assert pairs.groupby("o").p.nunique().max() == 1
        assert pairs.groupby("p").o.nunique().max() == 1
        assert raw[col].isna().equals(anon[col].isna())
        originals = set(pairs.o)
        assert not any(o in p for p in set(pairs.p) for o in originals if len(o) > 2)


def test_approximations_within_bounds(spark, sf_small):
    est = videos.approx_distinct_authors_per_video(spark, sf_small).toPandas().set_index("post_id").authors
    raw = read_table(spark, sf_small, "video_comments").select("post_id", "author_id").toPandas()
    exact = raw.dropna().groupby("post_id").author_id.nunique()
    for post, n in exact.items():
        assert abs(est[post] - n) <= 0.05 * n + 1
    scores = labels.usable_scores(spark, sf_small).select("score").toPandas().score.sort_values().tolist()
    n = len(scores)
    for r in labels.approx_score_quantiles(spark, sf_small).collect():
        lo = sum(1 for x in scores if x < r["value"])
        hi = sum(1 for x in scores if x <= r["value"])
        assert lo - 0.01 * n - 1 <= r["q"] * n <= hi + 0.01 * n + 1


def test_langid_held_out_accuracy(spark, sf_small):
    assert langid.heldout_accuracy(spark, sf_small) >= 0.9


def _made_up_languages(spark):
    """Training rows and texts that are made up for the tests."""
    train = spark.createDataFrame([("en", "the cat and the dog"), ("fr", "le chat et le chien"), ("es", "el gato y el perro"), ("vi", "con mèo và con chó")], "language string, text string")
    docs = spark.createDataFrame([("a", "the dog's cat"), ("b", "le chien"), ("c", "123"), ("d", None)], "id string, text string")
    return langid.gram_counts(train), docs


def test_bayes_grams_of_texts_are_not_shuffled(spark):
    counts, docs = _made_up_languages(spark)
    found = langid.bayes_posterior(docs, "id", langid.train_bayes(counts))
    got = {r["id"]: r for r in found.collect()}
    assert got["a"]["p_en"] > 0.9 and got["b"]["p_fr"] > 0.9 and got["c"]["p_en"] == got["d"]["p_vi"] == 0.25
    assert "hashpartitioning(gram" not in found._jdf.queryExecution().executedPlan().toString()


def test_profiles_are_compared_where_the_text_is(spark):
    counts, docs = _made_up_languages(spark)
    found = langid.classify_profiles(docs, "id", langid.train_profiles(counts))
    got = {r["id"]: (r["language"], r["score"]) for r in found.collect()}
    assert got["a"][0] == "en" and got["b"][0] == "fr" and got["c"] == got["d"] == ("en", 0.0)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    for row in docs.select(langid.padded_words("text").alias("padded"), langid.grams("text").alias("grams")).collect():
        assert langid.ranked_grams(row["padded"]) == sorted(set(row["grams"]), key=lambda g: (-row["grams"].count(g), g))
