"""Corpus jobs over a folder of tables, with the parameters used in production.

Each takes ``(spark, tables_folder)`` and returns a DataFrame over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelsieve.llm.byte_pairs import encode_and_decode
from labelsieve.llm.embedding_duplicates import embedding_duplicates
from labelsieve.llm.language import identify, learn_profiles
from labelsieve.llm.line_duplicates import without_repeated_lines
from labelsieve.llm.near_duplicates import near_duplicates
from labelsieve.llm.packing import pack_texts
from labelsieve.llm.quality_classifier import classify, stems_of_toxic_texts
from labelsieve.llm.quality_rules import apply_rules, bucket_weights
from labelsieve.llm.token_files import read_token_files, write_token_files
from labelsieve.llm.web_archives import all_captures, read_records, write_archives
from labelsieve.llm.worktables import WorkTables

WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def _table(spark: SparkSession, tables_folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_folder.rstrip('/')}/{name}.parquet")


def _tokenizer(folder: str | None) -> str:
    """The word tokenizer's file as text, from ``folder`` or from TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), encoding="utf-8") as f:
        return f.read()


def rule_verdicts(spark: SparkSession, tables_folder: str) -> DataFrame:
    """Figures and verdict of the quality rules for every document. The trusted
    corpus is the documents labelled good and not toxic; the raw one is all."""
    docs = _table(spark, tables_folder, "documents").select("doc_id", "text")
    trusted = _table(spark, tables_folder, "labels").where("quality = 1 and toxic = 0").select("doc_id", F.lit(True).alias("trusted"))
    # Labels grow with the documents, so they are no table to broadcast. Each task holds its ids only, and texts stay unsorted.
    weights = bucket_weights(docs.join(trusted.hint("shuffle_hash"), "doc_id", "left"))
    return apply_rules(docs, weights).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_ratio")


def repeated_lines(spark: SparkSession, tables_folder: str) -> DataFrame:
    """Every document without lines that near-copy an earlier one: doc_id, removed_lines (their places) and text."""
    return without_repeated_lines(_table(spark, tables_folder, "documents").select("doc_id", "text")).select(
        "doc_id", "removed_lines", "text")


def packed_sequences(spark: SparkSession, tables_folder: str) -> DataFrame:
    """All documents packed into training sequences of a byte-level model, whose
    tokens are the bytes of the text and an end mark: one row per piece, with its bytes."""
    return pack_texts(_table(spark, tables_folder, "documents"))


def document_languages(spark: SparkSession, tables_folder: str) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred and score. A
    third of the documents, by a hash of their id, is held out from learning."""
    docs = _table(spark, tables_folder, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    profiles = learn_profiles(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), profiles).select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, tables_folder: str) -> DataFrame:
    """The quality of every document: doc_id, quality (0 to 1) and good. Words
    that start as those typical of texts labelled toxic count as insults."""
    docs = _table(spark, tables_folder, "documents").select("doc_id", "text")
    stems = stems_of_toxic_texts(docs, _table(spark, tables_folder, "labels"))
    return classify(docs, stems=stems).select("doc_id", "quality", "good")


def token_files(spark: SparkSession, tables_folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Writes all documents as token ids to record files in order of doc_id and
    reads them back: doc_id, start (ids of all documents before it), n_tokens
    (with the end id) and ids_crc32."""
    work = WorkTables(spark, "token-files")
    index = work.keep(write_token_files(
        _table(spark, tables_folder, "documents"), _tokenizer(tokenizer_folder), work.folder("records"), END_ID), "index")
    return read_token_files(index).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, tables_folder: str) -> DataFrame:
    """The near-duplicate group of every document: doc_id, n_shingles, component_id, kept."""
    return near_duplicates(_table(spark, tables_folder, "documents"))


def byte_pair_round_trip(spark: SparkSession, tables_folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Encodes and decodes all documents: doc_id, n_tokens, and digests of the ids and of the decoded text."""
    coded = encode_and_decode(_table(spark, tables_folder, "documents"), _tokenizer(tokenizer_folder))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def duplicate_embeddings(spark: SparkSession, tables_folder: str) -> DataFrame:
    """The group of near-equal vectors that each embedding belongs to: vec_id, n_links, component_id, kept."""
    return embedding_duplicates(_table(spark, tables_folder, "embeddings"))


def archived_pages(spark: SparkSession, tables_folder: str) -> DataFrame:
    """Writes all pages to WARC files and reads them back through their index: page_id,
    payload_bytes, payload_digest, record_type and refers_to."""
    pages = _table(spark, tables_folder, "pages")
    kind = pages.schema["page_id"].dataType
    records = read_records(all_captures(write_archives(pages, WorkTables(spark, "web-archives"))), with_payload=False)
    return records.select(F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast(kind).alias("refers_to"))
