"""Periodic runs against a scan of every lag, on made-up words."""

import random

import numpy as np
import pytest

from labelsieve.llm import periodic_runs as module


def every_run(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up(rng, letters, n):
    words = [rng.randrange(letters) for _ in range(n)]
    for _ in range(rng.randrange(3)):
        if n > 8:
            a, p = rng.randrange(n), rng.randint(1, n // 3)
            for i in range(a, rng.randint(a, n)):
                words[i] = words[a + (i - a) % p]
    return words


@pytest.mark.parametrize("small_lags", [1, 2, 8])
def test_equals_a_scan_of_every_lag(monkeypatch, small_lags):
    monkeypatch.setattr(module, "SMALL_LAGS", small_lags)
    rng = random.Random(small_lags)
    for _ in range(500):
        texts = [made_up(rng, rng.choice([1, 2, 3, 30]), rng.choice([0, 1, 6, 20, 200])) for _ in range(3)]
        bounds = np.cumsum([0, *map(len, texts)])
        got = module.runs_of(np.array(sum(texts, []), np.int32), bounds)
        assert [tuple(r) for r in got.tolist()] == [(s + b, n, q) for t, b in zip(texts, bounds.tolist()) for s, n, q in every_run(t)]


def test_rows_texts_and_digests(spark):
    long_text = "word " * 100_000 + "end"
    rows = [(1, None), (2, ""), (3, " a\tb a b\na b a b c "), (3, "a b c"), (None, "x x x x x x"), (4, "y y y y y"), (5, long_text),
            (6, "é é é é é é é é é é é é")]
    found = module.periodic_runs(spark.createDataFrame(rows, "doc_id int, text string"))
    got = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()), key=str)
    assert got == sorted([
        (1, 0, [], ""), (2, 0, [], ""), (3, 9, [(0, 8, 2)], "a b c"), (3, 3, [], "a b c"), (None, 6, [(0, 6, 1)], "x"),
        (4, 5, [], "y y y y y"), (5, 100_001, [(0, 100_000, 1)], "word end"), (6, 6, [(0, 6, 1)], "é é")], key=str)
    best = {(r.doc_id, r.n_words): (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in module.digest_runs(found).collect()}
    assert best[3, 9] == (1, 0, 8, 2, 4000) and best[1, 0] == (0, None, None, None, None)
    assert module.periodic_runs(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_the_most_frequent_repetition_is_named(spark):
    text = " ".join(["a b"] * 4 + ["c"] * 6 + ["d e f"] * 4 + ["g"] * 6 + ["h i"] * 4 + ["h"])
    best = module.digest_runs(module.periodic_runs(spark.createDataFrame([(1, text)], "id int, text string"), "id")).first()
    assert (best.n_runs, best.start, best.length, best.period, best.exponent_milli) == (5, 8, 6, 1, 6000)
