"""Stretches of text whose words repeat with a fixed period.

A run of period q is at least four periods and six words long, so each of its
words occurs four times in it. Words that are rarer than that in their part of a
text can't belong to a run: they split the part, and the rest is counted anew
until nothing splits. What survives is scanned for words that equal the one a
lag further on. Small lags are tried one by one. Larger ones are read off blocks
as long as the lag, at places as far apart as half of it: a run holds such a block
and its repetition, and if a block comes back twice within its own length, its
period is a smaller one. Each such stretch is then followed word by word.

All texts of a batch are one array of word codes, so these are steps of array
arithmetic, linear in the words but for a sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelsieve.llm.words import mixed, pieces, split_words

LEAST_WORDS = 6
LEAST_PERIODS = 4
# Lags up to this, a power of two, are tried one by one.
SMALL_LAGS = 8

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, n_words, ``runs`` (start, length and smallest
    period in words, by start, then period) and ``collapsed``, the words joined by
    single spaces without those that a run repeats after its first period.

    A run can't be extended by a neighbouring word. Runs may overlap. A null or
    empty text has no words, no runs and an empty ``collapsed``. Rows are handled
    one by one, so null and repeated ids are kept as they are.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = rows.mapInArrow(
        _found, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, "
                "runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return found.withColumnRenamed("id", id_column)


def digest_runs(found: DataFrame) -> DataFrame:
    """``periodic_runs`` with its runs and texts as counts and digests, and the run
    that repeats most often (then the first, then the one of the smallest period)."""
    # Quotients of whole numbers below 2**26 differ as doubles whenever they differ.
    ranked = F.transform("runs", lambda r: F.struct(
        (r.length / r.period).alias("exponent"), (-r.start).alias("start"), (-r.period).alias("period"), r.length.alias("length")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    best = found.withColumn("best", F.array_max(ranked))
    return best.select(
        *[c for c in found.columns if c not in ("runs", "collapsed")],
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        words = split_words(piece["text"])
        runs = runs_of(words.codes, words.starts)
        row = np.searchsorted(words.starts, runs[:, 0], "right") - 1
        kept = np.ones(len(words.codes), bool)
        for start, length, period in runs.tolist():
            kept[start + period : start + length] = False
        left = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(kept)])[words.starts], pa.int32()), words.distinct.take(pa.array(words.codes[kept])))
        own = pa.StructArray.from_arrays(
            [pa.array(runs[:, 0] - words.starts[row]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], names=["start", "length", "period"])
        bounds = np.searchsorted(row, np.arange(len(piece) + 1))
        yield pa.RecordBatch.from_arrays(
            [piece["id"], pa.array(np.diff(words.starts)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), own).cast(_RUNS),
             pc.binary_join(left, " ")],
            names=["id", "n_words", "runs", "collapsed"])


def runs_of(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows of (start, length, period) by start, then period, for the texts
    ``codes[bounds[i]:bounds[i + 1]]``; starts count from the first text's."""
    at, part = _frequent(codes, bounds)
    if not len(at):
        return np.zeros((0, 3), np.int64)
    # A value of its own after each part keeps words of different parts apart.
    new = np.flatnonzero(np.diff(part)) + 1
    values = np.insert(codes[at].astype(np.int64), new, -1 - np.arange(len(new)))
    place = np.insert(at, new, -1)
    found = {(s, e): q for q, s, e in sorted([*_small_lags(values), *_large_lags(values)], reverse=True)}
    runs = np.array([(place[s], e - s, q) for (s, e), q in found.items()], np.int64).reshape(-1, 3)
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _frequent(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that can belong to a run, and the part each lies in."""
    at = np.arange(len(codes))
    part = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    while len(at):
        _, word, counts = np.unique(part * (np.int64(codes.max()) + 1) + codes[at], return_inverse=True, return_counts=True)
        often = counts[word] >= LEAST_PERIODS
        at, before = at[often], part[often]
        part = np.cumsum(np.diff(at, prepend=-2) + np.diff(before, prepend=-1) * len(codes) != 1) - 1
        long = np.bincount(part)[part] >= LEAST_WORDS if len(at) else often[:0]
        at, part = at[long], part[long]
        if often.all() and long.all():
            break
    return at, part


def _small_lags(values: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(period, start, end) of the runs with each small lag, multiples of a period included."""
    for q in range(1, SMALL_LAGS + 1):
        equal = np.zeros(max(0, len(values) - q) + 2, np.int8)
        equal[1:-1] = values[:-q] == values[q:]
        starts, ends = np.flatnonzero(np.diff(equal) == 1), np.flatnonzero(np.diff(equal) == -1)
        enough = ends - starts + q >= max(LEAST_WORDS, LEAST_PERIODS * q)
        for s, e in zip(starts[enough].tolist(), ends[enough].tolist()):
            yield q, s, e + q


def _large_lags(values: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """As ``_small_lags``, for all lags above."""
    hashes, places, step = mixed(values.astype(np.uint64)), np.arange(len(values)), 1
    while len(values) > LEAST_PERIODS * step:
        # Of blocks of this many words to blocks of twice as many.
        hashes, places = mixed(hashes[:-step] * np.uint64(3) + hashes[step:]), places[:-step]
        if step >= SMALL_LAGS:
            # Row k holds the blocks that start step + 1 to 2 * step after block k * step.
            later = hashes[step + 1 :]
            later = np.pad(later, (0, -len(later) % step)).reshape(-1, step)
            same = later == hashes[::step][: len(later), None]
            once = np.flatnonzero(same.sum(1) == 1)
            followed: dict[int, int] = {}
            for k, lag in zip(once.tolist(), (same[once].argmax(1) + step + 1).tolist()):
                at = int(places[k * step])
                if at + lag < followed.get(lag, 0):
                    continue
                start, end = _stretch(values, at, lag)
                followed[lag] = end
                if end - start >= LEAST_PERIODS * lag:
                    yield lag, start, end
        step *= 2


def _stretch(values: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which each word equals the one ``lag`` further on."""
    end, size = at, 64
    while end + lag < len(values):
        differ = values[end : end + size][: len(values) - lag - end] != values[end + lag : end + lag + size]
        if differ.any():
            end += int(differ.argmax())
            break
        end, size = end + len(differ), size * 2
    start, size = at, 64
    while start:
        low = max(0, start - size)
        differ = values[low:start] != values[low + lag : start + lag]
        if differ.any():
            start -= int(differ[::-1].argmax())
            break
        start, size = low, size * 2
    return start, end + lag
