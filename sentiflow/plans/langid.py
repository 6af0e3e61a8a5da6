"""Character n-gram language identification trained on the data itself.

Training texts are microblog posts whose declared language is one of
en / vi / es / fr.  Two detectors share one n-gram count table:

* the rank-profile method (Cavnar & Trenkle, 1994): per language the
  `profile_size` most frequent 1- to 3-grams (of '_'-padded lower-cased
  words) ranked by frequency; a text's own profile is compared by the
  out-of-place distance and the closest language wins;
* a multinomial Naive Bayes over the same grams (add-one smoothing over
  each language's `vocab_size` most frequent grams), which yields a
  posterior probability, used to keep comments judged English with
  probability >= 0.9.

Gram counting is an explode + partial aggregate.  A text has far more grams
than words, so those of scored texts are never shuffled or stored: rank
profiles are compared where the text is, and the Bayes model, which has a row
per gram of the training texts, is broadcast to the texts.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.functions.text import is_blank
from sentiflow.llm.batches import broadcast_if_small, map_batches
from sentiflow.operators.materialize import checkpointed
from sentiflow.operators.topk import top_k_per_group
from sentiflow.plans.tweets import with_text_and_id
from sentiflow.sources.tables import read_table

LANGUAGES = ("en", "vi", "es", "fr")
PROFILE_SIZE = 400
HELD_OUT_BUCKETS = 5


def padded_words(text_col) -> Column:
    """The lower-cased words (runs of letters and apostrophes), padded as
    `_word_` and separated by spaces."""
    t = F.lower(F.coalesce(F.col(text_col) if isinstance(text_col, str) else text_col, F.lit("")))
    words = F.trim(F.regexp_replace(t, r"[^\p{L}']+", " "))
    return F.when(words == "", F.lit("")).otherwise(F.concat(F.lit("_"), F.regexp_replace(words, " ", "_ _"), F.lit("_")))


def grams(text_col) -> Column:
    """All character 1- to 3-grams of the '_'-padded lower-cased words: the
    overlapping windows of 1, 2 and 3 non-space characters, found with a
    look-ahead match (no per-word lambda, so the expression stays inside
    generated code)."""
    padded = padded_words(text_col)
    return F.concat(*[F.regexp_extract_all(padded, F.lit(f"(?=([^ ]{{{n}}}))"), 1) for n in (1, 2, 3)])


def training_rows(tweets: DataFrame) -> DataFrame:
    t = with_text_and_id(tweets).where(F.col("text").isNotNull() & F.col("lang").isin(*LANGUAGES) & F.col("tweet_id").isNotNull())
    t = t.dropDuplicates(["tweet_id"])
    return t.select("tweet_id", F.col("lang").alias("language"), "text", (F.abs(F.xxhash64("tweet_id")) % HELD_OUT_BUCKETS == 0).alias("held_out"))


def gram_counts(rows: DataFrame) -> DataFrame:
    """(language, gram, n) over the rows' texts."""
    g = rows.select("language", F.explode(grams("text")).alias("gram"))
    return g.groupBy("language", "gram").agg(F.count("*").alias("n"))


def train_profiles(counts: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """Per language the `size` most frequent grams with rank 1..size."""
    ranked = top_k_per_group(counts, ["language"], [F.col("n").desc(), F.col("gram").asc()], size)
    return ranked.select("language", "gram", F.col("rank").cast("int"))


def ranked_grams(padded: str) -> list[str]:
    """The different grams of `padded_words`, the most frequent first; ties in
    the order of their characters."""
    counts = Counter(padded.replace(" ", ""))
    for word in padded.split():
        counts.update(map("".join, zip(word, word[1:])))
        counts.update(map("".join, zip(word, word[1:], word[2:])))
    return sorted(sorted(counts), key=counts.__getitem__, reverse=True)


def _per_gram(model: DataFrame, value: str, prefix: str) -> DataFrame:
    """One row per gram with one `value` column per language (null where the
    gram is not in that language's model)."""
    wide = model.groupBy("gram").pivot("language", list(LANGUAGES)).agg(F.first(value))
    return wide.select("gram", *[F.col(lang).alias(f"{prefix}{lang}") for lang in LANGUAGES])


def classify_profiles(docs: DataFrame, key: str, profiles: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """Closest language by out-of-place distance; score = 1 - distance /
    maximum distance, in [0, 1].  Ties go to the language listed first, and so
    do texts without any gram (digits or emoji only), with score 0.

    The trained profiles have at most languages x `size` rows and go to every
    task; each text is ranked and scored there by itself."""
    ranks: dict[str, list[tuple[int, int]]] = {}
    for row in profiles.collect():
        ranks.setdefault(row["gram"], []).append((LANGUAGES.index(row["language"]), row["rank"]))

    def score(padded: str) -> tuple[str, float]:
        found, near = ranked_grams(padded), [0] * len(LANGUAGES)
        for rank, gram in enumerate(found, 1):
            for language, own in ranks.get(gram, ()):
                near[language] += max(size - abs(rank - own), 0)
        best = max(near)
        return LANGUAGES[near.index(best)], best / (len(found) * size) if found else 0.0

    def work(batches):
        for batch in batches:
            languages, scores = zip(*map(score, batch.column("padded").to_pylist())) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], [key, "language", "score"])

    schema = T.StructType([docs.schema[key], T.StructField("language", T.StringType()), T.StructField("score", T.DoubleType())])
    return map_batches(docs.select(key, padded_words("text").alias("padded")), work, schema)


def langid_ngram_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language and score for every distinct non-blank comment, by the rank
    profiles trained on the microblog posts."""
    train = training_rows(read_table(spark, base_dir, "tweet_payloads"))
    profiles = train_profiles(gram_counts(train))
    comments = read_table(spark, base_dir, "video_comments").where(~is_blank("comment_text"))
    docs = comments.groupBy("comment_id").agg(F.min("comment_text").alias("text"))
    return classify_profiles(docs, "comment_id", profiles)


def heldout_accuracy(spark: SparkSession, base_dir: str) -> float:
    """Accuracy of profiles trained on four fifths of the posts, measured on
    the held-out fifth (chosen by hash of tweet id)."""
    train = training_rows(read_table(spark, base_dir, "tweet_payloads"))
    profiles = train_profiles(gram_counts(train.where(~F.col("held_out"))))
    test = train.where(F.col("held_out"))
    pred = classify_profiles(test, "tweet_id", profiles).join(test.select("tweet_id", F.col("language").alias("truth")), "tweet_id")
    row = pred.agg(F.avg((F.col("language") == F.col("truth")).cast("double")).alias("acc")).first()
    return float(row["acc"] or 0.0)


def write_profiles(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    train = training_rows(read_table(spark, base_dir, "tweet_payloads"))
    train_profiles(gram_counts(train)).write.mode("overwrite").parquet(out_dir)


# ---------------------------------------------------------------- Naive Bayes posterior

def train_bayes(counts: DataFrame) -> DataFrame:
    """(language, gram, logp) for every gram of each language, plus the
    log-probability `log_unseen` of any other gram."""
    tot = counts.groupBy("language").agg(F.sum("n").alias("_tot"), F.count("*").alias("_v"))
    denom = F.col("_tot") + F.col("_v") + 1
    m = counts.join(F.broadcast(tot), "language")
    return m.select("language", "gram", F.log((F.col("n") + 1) / denom).alias("logp"), F.log(1.0 / denom).alias("log_unseen"))


def bayes_posterior(docs: DataFrame, key: str, model: DataFrame) -> DataFrame:
    """Posterior probability of each language per document (uniform prior),
    as columns `p_<language>`.

    log P(doc | lang) = sum over the doc's grams of log p(gram | lang), written
    as grams x log_unseen + sum of (logp - log_unseen) over the grams in the
    model.  The model is pivoted to one row per gram, of which alphabets allow
    few, and broadcast: the grams of a text stay where it is and are summed as
    they are found.  The per-language unseen log-probabilities are one row."""
    gains = checkpointed(_per_gram(model.select("language", "gram", (F.col("logp") - F.col("log_unseen")).alias("gain")), "gain", "g_"))
    joined = docs.select(key, F.explode_outer(grams("text")).alias("gram")).join(broadcast_if_small(gains), "gram", "left")
    per_doc = joined.groupBy(key).agg(F.count("gram").alias("_grams"), *[F.sum(F.coalesce(F.col(f"g_{lang}"), F.lit(0.0))).alias(f"g_{lang}") for lang in LANGUAGES])
    unseen = model.groupBy().pivot("language", list(LANGUAGES)).agg(F.first("log_unseen"))
    unseen = unseen.select(*[F.col(lang).alias(f"u_{lang}") for lang in LANGUAGES])
    per_doc = per_doc.crossJoin(F.broadcast(unseen))
    ll = {lang: F.col("_grams") * F.col(f"u_{lang}") + F.col(f"g_{lang}") for lang in LANGUAGES}
    per_doc = per_doc.select(key, *[v.alias(f"ll_{lang}") for lang, v in ll.items()])
    top = F.greatest(*[F.col(f"ll_{lang}") for lang in LANGUAGES])
    per_doc = per_doc.select(key, *[F.exp(F.col(f"ll_{lang}") - top).alias(f"e_{lang}") for lang in LANGUAGES])
    total = sum((F.col(f"e_{lang}") for lang in LANGUAGES), F.lit(0.0))
    return per_doc.select(key, *[(F.col(f"e_{lang}") / total).alias(f"p_{lang}") for lang in LANGUAGES])


def english_comment_filter(spark: SparkSession, base_dir: str, min_probability: float = 0.9) -> DataFrame:
    """Comments judged English with posterior probability >= min_probability
    by the n-gram Naive Bayes detector; blank texts are dropped."""
    train = training_rows(read_table(spark, base_dir, "tweet_payloads"))
    model = train_bayes(checkpointed(gram_counts(train)))
    comments = read_table(spark, base_dir, "video_comments").where(~is_blank("comment_text"))
    docs = comments.groupBy("comment_id").agg(F.min("comment_text").alias("text"))
    post = bayes_posterior(docs, "comment_id", model).where(F.col("p_en") >= min_probability)
    kept = comments.join(post.select("comment_id", F.col("p_en").alias("english_probability")), "comment_id")
    return kept.select("comment_id", "post_id", "comment_text", "english_probability")
