"""Encoding, record files and decoding against the tokenizers library, on made-up texts."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from labelsieve.llm.byte_pairs import BytePairs, encode_and_decode
from labelsieve.llm.record_files import framed, masked_checksums, unframed
from labelsieve.llm.token_files import read_token_files, write_token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    letters = "aaabcdeéèñßüÅΣσςİIıǅﬁ１２3456'’’s't.,;:!?&#$ \t\n\r\x0b\x0c\x1c\x85\xa0 　​﻿कि日本語😀👨‍👩‍👧̧́é"
    made = ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(400)]
    odd = [None, "", " ", "\xa0", "<|endoftext|>", "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|>", "aaaaaaaaaaaaa", "a" * 5000,
           "ΟΔΥΣΣΕΥΣ ΣΑΣ", "it's we're I'LL", "\x00", "word " * 3000, "The quick brown fox"]
    return [*enumerate(odd + made)]


def test_ids_and_text_equal_the_library(spark, texts):
    library = Tokenizer.from_file(FILE)
    df = spark.createDataFrame(texts, "doc_id long, text string")
    with open(FILE) as f:
        rows = encode_and_decode(df, f.read()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id][1] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids, repr(texts[row.doc_id][1])
        assert row.n_tokens == len(ids) and row.decoded == library.decode(ids, skip_special_tokens=False)


def test_merges_from_the_left_when_a_later_merge_makes_an_earlier_pair():
    pairs = BytePairs(open(FILE).read())
    expected = [x.tolist() for x in pairs.encode_words(["aaaaa", "banana", "x"])]
    pairs._ordered = False
    assert [x.tolist() for x in pairs.encode_words(["aaaaa", "banana", "x"])] == expected


def test_files_hold_every_document_in_order(spark, texts, tmp_path):
    library = Tokenizer.from_file(FILE)
    df = spark.createDataFrame(texts[::-1], "doc_id long, text string").withColumn("file", F.lit("x")).repartition(3)
    index = write_token_files(df, open(FILE).read(), f"file://{tmp_path}/files", end_id=1)
    index.write.parquet(f"{tmp_path}/index")
    got = {r.id: r for r in read_token_files(spark.read.parquet(f"{tmp_path}/index")).collect()}
    start = 0
    for i, text in texts:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (got[i].start, got[i].n_tokens) == (start, len(ids))
        assert zlib.crc32(got[i].ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    index = write_token_files(docs, open(FILE).read(), f"{tmp_path}/files", end_id=1)
    assert read_token_files(index).collect() == []
    assert encode_and_decode(docs, open(FILE).read()).collect() == []


def test_checksums_and_damage():
    rng = np.random.default_rng(0)
    data = rng.integers(0, 256, 5000).astype(np.uint8)
    bounds = np.array([0, 0, 9, 10, 700, 5000])
    # The published check value of CRC-32C for the digits 1 to 9 is E3069283.
    digits = np.frombuffer(b"123456789", np.uint8)
    masked = ((0xE3069283 >> 15 | 0xE3069283 << 17) + 0xA282EAD8) & 0xFFFFFFFF
    assert masked_checksums(digits, np.array([0, 9])).tolist() == [masked]
    file, starts = framed(data, bounds)
    records, found = unframed(file, starts)
    assert np.array_equal(records, data) and np.array_equal(found, bounds)
    file[starts[3] + 50] ^= 1
    with pytest.raises(ValueError):
        unframed(file, starts)
