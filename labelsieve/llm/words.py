"""Words of Arrow text batches as integer codes, for work inside tasks.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Each distinct word of a batch is held once; the
batch itself becomes one flat array of codes into that list, so later steps
are array arithmetic instead of string handling.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text handled at once inside a task. A longer single text is a piece of its own.
PIECE_BYTES = 8 << 20


class Words(NamedTuple):
    """``codes[starts[i]:starts[i + 1]]`` are row i's words, as positions in ``distinct``."""

    codes: np.ndarray
    starts: np.ndarray
    distinct: pa.Array

    def rows(self) -> np.ndarray:
        """The row number of every word."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of each text; a null text has none. ``lower`` folds A-Z only."""
    texts = pc.fill_null(texts, "")
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    bounds = parts.offsets.to_numpy()
    flat = parts.values.slice(bounds[0], bounds[-1] - bounds[0])
    filled = pc.greater(pc.binary_length(flat), 0)
    starts = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])[bounds - bounds[0]]
    coded = flat.filter(filled).dictionary_encode()
    return Words(coded.indices.to_numpy(), starts, coded.dictionary)


def word_hashes(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each distinct word, equal in every task and run."""
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter(map(digest, distinct.cast(pa.binary()).to_pylist()), np.uint64, len(distinct))


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values spread evenly, so that their low or high bits can be used alone."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``size`` bytes of ``column``, which bounds
    what a task holds at once whatever the batch size; no row is cut."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes.astype(np.int64)) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(group)] if len(group) else []
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
