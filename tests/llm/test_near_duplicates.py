"""Near duplicates against a brute-force comparison of all pairs, on made-up texts."""

import random
import re

import pytest

from labelsieve.llm import groups, near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < 5:
        return {tuple(words)}
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {(i, len(sets[i]), find(i), find(i) == i) for i in sets}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    rows, n = [], 0
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.randint(30, 200))
        for _ in range(rng.choice([1, 2, 3, 12])):
            words = list(base)
            for _ in range(rng.choice([0, 1, 2, 5])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((n, " ".join(words)))
            n += 1
    odd = [None, "", "  \n ", "One two", "one TWO", "one two", "Éa b c d e", "éa b c d e", "a " * 50, "a a a a a"]
    return rows + [(n + i, t) for i, t in enumerate(odd)]


def result(df):
    return {tuple(r) for r in df.collect()}


def test_equals_brute_force(spark, texts):
    df = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    assert result(near_duplicates.near_duplicates(df)) == brute_force(texts)


def test_same_links_when_groups_are_cut_into_blocks(spark, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_BLOCK", 3)
    monkeypatch.setattr(near_duplicates, "SHINGLE_BLOCK", 300)
    df = spark.createDataFrame(texts, "doc_id long, text string")
    assert result(near_duplicates.near_duplicates(df)) == brute_force(texts)


def test_null_ids_repeated_rows_and_other_columns(spark):
    text = "one two three four five six"
    rows = [(5, text, 1), (5, text, 1), (None, text, 2), (None, "alone", 3), (7, None, 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, node int")
    got = sorted(map(tuple, near_duplicates.near_duplicates(df).collect()), key=str)
    assert got == sorted([(5, 2, 5, True), (5, 2, 5, True), (None, 2, 5, False), (None, 1, None, True), (7, 0, 7, True)], key=str)


def test_empty_table(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_whole_groups_joins_batches():
    import pyarrow as pa

    keys = [0, 0, 0, 0, 1, 2, 2, 3, 3, 3]
    batches = pa.table({"k": keys, "v": range(10)}).to_batches(max_chunksize=3)
    seen = []
    for table, bounds in groups.whole_groups(iter(batches), ["k"]):
        seen += [table["k"][int(a) : int(b)].to_pylist() for a, b in zip(bounds, bounds[1:])]
    assert seen == [[0] * 4, [1], [2, 2], [3] * 3]
