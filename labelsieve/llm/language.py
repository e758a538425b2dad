"""Language identification by rank-order profiles.

A profile lists the most frequent letter sequences of a language, one to three
letters long with word edges marked, in order of frequency. A text is compared
by its own list: each sequence adds the difference of its two ranks, or the
length of a profile where the language lacks it. The least sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelsieve.llm.words import pieces

PROFILE_LENGTH = 300
UNKNOWN = "und"

# Characters and bytes handled at once in a task: each takes some 80 bytes of memory
# meanwhile. A longer text goes through in slices.
SLICE = 1 << 20

_EDGE = 1
_BITS = np.uint64(21)


class Profiles(NamedTuple):
    """Languages by name; sequences in order; and each one's rank in each language."""

    languages: list[str]
    sequences: np.ndarray
    ranks: np.ndarray


def learn_profiles(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> Profiles:
    """Profiles of all languages named in ``docs``, counted over all of their
    texts. Rows without a text or a language teach nothing. Equal counts are
    ranked by the sequences' code points."""
    rows = docs.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).where(
        "lang is not null and text is not null")
    counts = rows.mapInArrow(_counted, "lang string, sequence long, n long").groupBy("lang", "sequence").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "sequence"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= PROFILE_LENGTH).select("lang", "sequence", "rank").collect()
    languages = sorted({r.lang for r in top})
    sequences = np.unique(np.array([r.sequence for r in top], np.uint64))
    ranks = np.full((len(sequences) + 1, max(1, len(languages))), PROFILE_LENGTH, np.int32)
    for r in top:
        ranks[np.searchsorted(sequences, np.uint64(r.sequence)), languages.index(r.lang)] = r.rank - 1
    return Profiles(languages, sequences, ranks)


def identify(docs: DataFrame, profiles: Profiles, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, which replace columns of those names.

    The score is 1 where text and profile agree in every rank and 0 where they
    share nothing. A null text, one without a letter, or any text when no
    profile is known gives ``und`` and 0. Equal sums go to the first name.
    """
    docs = docs.drop("lang_pred", "score")
    schema = T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text_column, SLICE):
            best, score = _nearest(piece[text_column].to_pylist(), profiles)
            names = [profiles.languages[b] if b >= 0 else UNKNOWN for b in best]
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(names, pa.string()), pa.array(score)],
                                             names=[*piece.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(named, schema)


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All letter sequences of some texts in lower case, and the bounds of each text's."""
    points = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    letter = _letters()[points]
    points = np.where(letter, points, np.uint64(_EDGE))
    # At each letter: itself, with the next one, with both neighbours, and a word's first with its edge.
    at = np.flatnonzero(letter)
    before, own, after = points[at - 1], points[at], points[at + 1]
    pair = own << _BITS | after
    found = np.stack([own, pair, before << _BITS + _BITS | pair, np.where(before == _EDGE, before << _BITS | own, 0)], axis=1)
    ends = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return found.ravel(), np.searchsorted(at, ends) * 4


def _counts(sequences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, counts = np.unique(sequences, return_counts=True)
    return (distinct[1:], counts[1:]) if len(distinct) and distinct[0] == 0 else (distinct, counts)


def _counts_of_long(text: str) -> tuple[np.ndarray, np.ndarray]:
    """As ``_counts`` of all sequences of one text, whatever its length."""
    total: tuple[np.ndarray, np.ndarray] = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for start in range(0, len(text), SLICE):
        # The characters beside a slice are seen by its own, but not counted.
        own = text[start : start + SLICE]
        left, right = text[max(0, start - 1) : start], text[start + SLICE : start + SLICE + 1]
        skipped = [4 * c.isalpha() for c in (left, right)]
        found = _sequences([left + own + right])[0]
        distinct, counts = _counts(found[skipped[0] : len(found) - skipped[1]])
        names, place = np.unique(np.concatenate([total[0], distinct]), return_inverse=True)
        total = names, np.bincount(place, np.concatenate([total[1], counts]), len(names)).astype(np.int64)
    return total


def _counts_of_each(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The different sequences of each text, and how often each occurs."""
    lower = [(t or "").lower() for t in texts]
    sequences, bounds = _sequences([t if len(t) <= SLICE else "" for t in lower])
    return [_counts(sequences[a:b]) if len(t) <= SLICE else _counts_of_long(t) for t, a, b in zip(lower, bounds, bounds[1:])]


def _ranked(distinct: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent sequences, in order."""
    return distinct[np.argsort(-counts, kind="stable")[:PROFILE_LENGTH]]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, size=SLICE):
        names = np.array(piece["lang"].to_pylist(), object)
        for name in set(names):
            # Joined by a space, which starts a new word as the end of a text does.
            texts = piece["text"].take(pa.array(np.flatnonzero(names == name))).to_pylist()
            distinct, counts = _counts_of_long(" ".join(texts).lower())
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(distinct), pa.string()), pa.array(distinct.astype(np.int64)), pa.array(counts)],
                names=["lang", "sequence", "n"])


def _nearest(texts: list[str | None], profiles: Profiles) -> tuple[np.ndarray, np.ndarray]:
    best, score = np.full(len(texts), -1), np.zeros(len(texts))
    own = [_ranked(*counts) for counts in _counts_of_each(texts)]
    sizes = np.array([len(o) for o in own])
    filled = np.flatnonzero(sizes)
    if not len(filled) or not profiles.languages:
        return best, score
    flat, starts = np.concatenate(own), (np.cumsum(sizes) - sizes)[filled]
    at = np.searchsorted(profiles.sequences, flat)
    at[at < len(profiles.sequences)] = np.where(
        profiles.sequences[at[at < len(profiles.sequences)]] == flat[at < len(profiles.sequences)],
        at[at < len(profiles.sequences)], len(profiles.sequences))
    rank = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    theirs = profiles.ranks[at]
    apart = np.where(theirs == PROFILE_LENGTH, PROFILE_LENGTH, np.abs(theirs - rank[:, None]))
    sums = np.add.reduceat(apart, starts, axis=0)
    best[filled] = sums.argmin(1)
    score[filled] = 1 - sums.min(1) / (sizes[filled] * PROFILE_LENGTH)
    return best, score
