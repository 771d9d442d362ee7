"""Document quality: plain text rules, then a likelihood ratio of word n-grams.

Two multinomials over hashed words and word endings are counted: one over trusted
documents, one over the whole corpus. A document's score is the mean log ratio
of the two over its n-grams, so it does not depend on the length, and every
document is kept or dropped by the same fixed threshold.

Everything runs as built-in Spark expressions inside the row; the only shuffle
is of n-gram bucket counts, a bounded number per task.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemscope.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"

#: Hash buckets of the two multinomials.
BUCKETS = 16_384
#: Trusted documents the target multinomial is counted over.
TRUSTED_DOCUMENTS = 20_000
#: Lowest mean log ratio of a kept document.
LEAST_SCORE = -0.5
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def split_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text."""

    def covered(windows: Column) -> Column:
        """Sorted windows with their positions: equal ones are neighbours."""
        repeated = F.filter(
            windows,
            lambda item, i: (F.get(windows, i - 1)["window"] == item["window"])
            | F.coalesce(F.get(windows, i + 1)["window"] == item["window"], F.lit(False)),
        )
        places = F.transform(repeated, lambda item: F.array(*[item["at"] + F.lit(step) for step in range(3)]))
        return F.size(F.array_distinct(F.flatten(places)))

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda value, i: F.struct(value.alias("window"), i.alias("at")))
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), let(F.sort_array(placed), covered)
        ).otherwise(0)

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )
    return F.when(F.size(words) > 3, let(windows, count)).otherwise(0)


def ngram_buckets(words: Column) -> Column:
    """Bucket of each word and of the three characters that end it. Endings are
    few, so they tell text from markup also where every word is new."""
    grams = F.concat(words, F.transform(words, lambda word: F.concat(F.lit(" "), F.right(word, F.lit(3)))))
    return F.transform(grams, lambda gram: F.pmod(F.xxhash64(gram), F.lit(BUCKETS)).cast("int"))


def fit_log_ratios(df: DataFrame, text: str, trusted: str) -> list[float]:
    """Log ratio of trusted to corpus probability by bucket, with one added to
    each count. Counts cover every row; without trusted rows all ratios are 0."""
    counted = (
        df.select(
            F.coalesce(F.col(trusted), F.lit(False)).alias("trusted"),
            F.explode(let(split_words(F.col(text)), ngram_buckets)).alias("bucket"),
        )
        .groupBy("bucket")
        .agg(F.count("*").alias("corpus"), F.count_if("trusted").alias("target"))
        .collect()
    )
    corpus, target = [1] * BUCKETS, [1] * BUCKETS
    for row in counted:
        corpus[row["bucket"]] += row["corpus"]
        target[row["bucket"]] += row["target"]
    if sum(target) == BUCKETS:
        return [0.0] * BUCKETS
    shift = math.log(sum(corpus) / sum(target))
    return [math.log(a / b) + shift for a, b in zip(target, corpus, strict=True)]


def judge_quality(df: DataFrame, text: str, ratios: list[float], least_score: float = LEAST_SCORE) -> DataFrame:
    """Add the statistics, ``base_failed``, ``quality_score`` and ``kept``.

    Null and empty texts have no words and fail. Repeated rows are judged
    alike, other columns pass through and columns of the added names are
    replaced.
    """
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    whole = F.coalesce(F.col(text), F.lit(""))

    def measure(words: Column) -> Column:
        total = F.aggregate(
            ngram_buckets(words), F.lit(0.0), lambda total, bucket: total + F.get(table, bucket)
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            (total / F.nullif(2 * F.size(words), F.lit(0))).alias("quality_score"),
        )

    def repeats(lines: Column) -> Column:
        return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")

    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = df.withColumn("_measures", let(split_words(whole), measure))
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    return (
        measured.withColumns(
            {name: F.col(f"_measures.{name}") for name in ("n_words", "word_chars", "n_repeat_words", "quality_score")}
            | {
                "n_symbols": F.char_length(F.regexp_replace(whole, SYMBOLS, "")).cast("long"),
                "n_dup_lines": let(lines, repeats),
            }
        )
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality_score") >= least_score))
        .drop("_measures")
    )


def trusted_documents(labels: DataFrame, most: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """At most ``most`` ids of documents labelled as good, in order of a hash."""
    good = labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0) & F.col("doc_id").isNotNull())
    ids = good.select("doc_id").distinct()
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def judge_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Judge ``docs`` by ratios of the labelled good documents to all of them."""
    trusted = trusted_documents(read_table(spark, base, "labels")).withColumn("_trusted", F.lit(True))
    # The limit above bounds what is broadcast.
    marked = docs.select("doc_id", "text").join(F.broadcast(trusted), "doc_id", "left")
    return judge_quality(docs, "text", fit_log_ratios(marked, "text", "_trusted"))


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return judge_documents(spark, read_table(spark, base, "documents"), base).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality_score",
    )
