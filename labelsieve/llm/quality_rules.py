"""Quality rules in DataFrame expressions.

Basic rules look at a text's length and repetition. Texts that pass are judged
by their hashed word n-grams: how much likelier a trusted corpus is to use them
than the raw corpus, as the mean log ratio of two multinomials.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

BUCKETS = 1 << 16
# Added to a bucket's trusted n-grams, found and expected, so that few of them prove little in a corpus of any size.
PRIOR_COUNT = 10.0
# A text is kept if its n-grams are on average at least so much likelier.
LEAST_LOG_RATIO = -0.1


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of every word of a text, in order."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))


def joined_with(hashes: Column, distance: int) -> Column:
    """A hash of each entry and the one ``distance`` further on, where there is one."""
    return with_value(hashes, lambda h: F.slice(
        F.zip_with(h, F.slice(h, distance + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)),
        1, F.greatest(F.size(h) - distance, F.lit(0))))


def bucket(ngram: Column) -> Column:
    return F.pmod(ngram, F.lit(BUCKETS)).cast("int")


def repeated_window_words(pairs: Column) -> Column:
    """Words that lie in a run of eight words found at least twice in the text,
    from the hashes of its word pairs."""

    def covered(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        equal = with_value(placed, lambda s: F.zip_with(
            s, F.slice(s, 2, F.size(s)), lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)).otherwise(F.array().cast("array<int>"))))
        # Each place covers a window, less what the place before it has covered.
        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last"))
        return F.aggregate(F.sort_array(F.array_distinct(F.flatten(equal))), start, lambda acc, i: F.struct(
            (acc.n + F.least(F.lit(WINDOW_WORDS), i - acc.last)).alias("n"), i.alias("last")), lambda acc: acc.n)

    return with_value(joined_with(joined_with(pairs, 2), 4), lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def bucket_weights(texts: DataFrame) -> list[float]:
    """The log ratio of each of the ``BUCKETS`` buckets, in order, from
    all words of all rows of ``texts`` (text, trusted). The raw corpus is all
    rows; a null ``trusted`` is false. Buckets without n-grams weigh 0."""
    rows = texts.select(F.coalesce(F.col("trusted").cast("int"), F.lit(0)).alias("trusted"),
                        word_hashes(F.coalesce("text", F.lit(""))).alias("words"))
    ngrams = rows.select("trusted", F.concat("words", joined_with(F.col("words"), 1)).alias("ngrams"))
    # The outer form: for the inner one, Spark computes the arrays once more to filter out empty ones first.
    rows = ngrams.select("trusted", F.explode_outer("ngrams").alias("ngram")).where("ngram is not null").select(
        "trusted", bucket(F.col("ngram")).alias("bucket"))
    counts = rows.groupBy("bucket").agg(F.count("*").alias("raw"), F.sum("trusted").alias("good"))
    # At most BUCKETS rows from here on.
    every = texts.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left")
    ordered = F.sort_array(F.collect_list(F.struct("bucket", "raw", "good")))
    totals = every.agg(ordered.alias("buckets"), F.sum("raw").alias("all_raw"), F.sum("good").alias("all_good"))

    def ratio(x: Column) -> Column:
        expected = F.col("all_good") * (x.raw / F.col("all_raw"))
        return F.log((x.good + PRIOR_COUNT) / (expected + PRIOR_COUNT))

    return totals.select(F.transform("buckets", lambda x: F.coalesce(ratio(x), F.lit(0.0)))).first()[0]


def apply_rules(docs: DataFrame, weights: list[float], text_column: str = "text") -> DataFrame:
    """``docs`` with the figures of each whole text and a verdict: n_words,
    word_chars (code points in words), n_symbols, n_dup_lines (lines with a word
    that equal an earlier one), n_repeat_words, base_failed, log_ratio and kept.
    These replace columns of the same names. A null or empty text has no words,
    so it fails; its log_ratio is 0."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    # A constant that Spark parses once, while planning.
    constant = F.from_json(F.lit(json.dumps([round(w, 6) for w in weights])), "array<double>")
    log_ratios = lambda ngrams: F.aggregate(ngrams, F.lit(0.0), lambda total, x: total + F.get(constant, bucket(x)))
    words, pairs = F.col("_words"), F.col("_pairs")
    added = {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_dup_lines": with_value(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_window_words(pairs).cast("long"),
        "log_ratio": (log_ratios(words) + log_ratios(pairs)) / F.greatest(F.size(words) + F.size(pairs), F.lit(1)),
    }
    hashed = docs.withColumn("_words", word_hashes(text)).withColumn("_pairs", joined_with(words, 1))
    figures = hashed.withColumns(added).drop("_words", "_pairs")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return figures.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("log_ratio") >= LEAST_LOG_RATIO))
