"""From raw documents to training windows.

Four stages, each over all documents that the one before it kept: quality rules
drop junk, language identification drops texts in no known language, the
similarity join keeps one document of each group of near copies, and packing
turns the rest into token windows. Each stage's result is written as Parquet in
the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemscope.llm import language_id, ngram_join, packing, quality
from redeemscope.session import job_dir
from redeemscope.sources.tables import read_table

#: Least probability of the language of a kept document.
LEAST_LANGUAGE_SCORE = 0.5


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the text rules and read like the trusted ones."""
    return quality.judge_documents(spark, docs, sf_dir).where("kept").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is one that the corpus is labelled with."""
    model = language_id.fit_language_model(docs, "text", "lang")
    judged = language_id.predict_language(docs, "text", model)
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)
    return judged.where(known).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts: the one with the smallest id.

    Rows are told apart by a number of their own, so that of rows with the same
    id and text one stays. Rows without an id come after all others.
    """
    folder = job_dir(spark, "numbered-documents")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    numbered = spark.read.parquet(f"{folder}/rows")
    classes = ngram_join.similar_texts(numbered, "_row", "text")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = (
        classes.join(numbered.select("_row", "doc_id"), "_row")
        .groupBy("class_id").agg(F.min(order).alias("first")).select("first._row")
    )
    return numbered.join(first, "_row", "left_semi").select(*docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token windows over the documents."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("language identification", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_each),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    folder = job_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
