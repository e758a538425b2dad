"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_folder)``. Its result is written and read
back before the next one starts, so a stopped run loses one stage at most. All
but the last return the columns they were given. Rows with null ids or texts are
handled as each operator states; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelsieve.llm.language import UNKNOWN, identify, learn_profiles
from labelsieve.llm.line_duplicates import without_repeated_lines
from labelsieve.llm.near_duplicates import near_duplicates
from labelsieve.llm.packing import pack_texts
from labelsieve.llm.quality_classifier import classify, stems_of_toxic_texts
from labelsieve.llm.worktables import WorkTables

# Texts whose letters fit no known language better than this are rejected.
LEAST_LANGUAGE_SCORE = 0.2


def _apart(docs: DataFrame) -> DataFrame:
    """The same rows under other names, so that no column an operator adds can clash."""
    return docs.toDF(*[f"own_{c}" for c in docs.columns])


def _given_back(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from rows that went through an operator."""
    return rows.select(*[F.col(f"`own_{c.replace('`', '``')}`").alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, tables_folder: str) -> DataFrame:
    """Documents in a language that the corpus names; those without letters go."""
    named = identify(_apart(docs), learn_profiles(docs), "own_text")
    return _given_back(named.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)), docs)


def good_quality(spark: SparkSession, docs: DataFrame, tables_folder: str) -> DataFrame:
    """Documents that the quality classifier takes for good."""
    labels = spark.read.parquet(f"{tables_folder}/labels.parquet")
    named = classify(_apart(docs), "own_text", stems=stems_of_toxic_texts(docs, labels))
    return _given_back(named.where("good"), docs)


def new_lines(spark: SparkSession, docs: DataFrame, tables_folder: str) -> DataFrame:
    """Documents without lines that near-copy an earlier one. A document that has nothing else goes."""
    left = without_repeated_lines(_apart(docs), "own_doc_id", "own_text")
    return _given_back(left.where((F.size("removed_lines") == 0) | (F.trim("own_text") != "")), docs)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_folder: str) -> DataFrame:
    """One document of each group of near duplicates. Rows equal in id and text stay once."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi").dropDuplicates(["doc_id", "text"])


def packed(spark: SparkSession, docs: DataFrame, tables_folder: str) -> DataFrame:
    """Training sequences of bytes, with an end mark after each document: one row per piece, with its bytes."""
    return pack_texts(docs)


STAGES = [
    ("known_language", known_language),
    ("good_quality", good_quality),
    ("new_lines", new_lines),
    ("one_of_each", one_of_each),
    ("packed", packed),
]


def run(spark: SparkSession, tables_folder: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs, work = spark.read.parquet(f"{tables_folder}/documents.parquet"), WorkTables(spark, "corpus-pipeline")
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, tables_folder), name)
    return docs
