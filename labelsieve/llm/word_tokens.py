"""Token ids of whole texts, put together from the ids of their words.

A tokenizer that drops white space gives a text the ids of its words, one after
another. Words repeat far more than texts do, so each is encoded once and kept
for the texts that follow in the same process.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from labelsieve.llm.words import Words, split_words

# Different words held by a process before it starts afresh.
KEPT_WORDS = 700_000


def separate_words(texts: pa.Array) -> Words:
    """The words of each text for a tokenizer that lowers case and parts letters
    from marks: "The end." gives "the", "end" and ".", so that fewer words differ.

    Case stays in batches with "<|", since special tokens are found before it is
    lowered, or with combining marks, which are joined to their letters before.
    """
    # Not after other capitals, of which one becomes a letter and a mark.
    parted = pc.replace_substring_regex(texts, r"([\p{Ll}A-Z])([.,;:!?])", r"\1 \2")
    cased = pc.any(pc.match_substring_regex(parted, r"<\||\p{M}")).as_py()
    return split_words(parted, lower=not cased)


def joined_runs(values: np.ndarray, starts: np.ndarray, counts: np.ndarray, picked: np.ndarray) -> np.ndarray:
    """The runs ``values[starts[i]:starts[i] + counts[i]]`` of each picked i, one after another."""
    sizes = counts[picked]
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(starts[picked] - before, sizes) + np.arange(sizes.sum())]


class WordTokens:
    """Encodes words with ``encode``, which takes a list of words and returns
    their ids in one array and the number of ids of each word."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 largest_id: int = 2**32 - 1):
        self._encode, self.largest_id = encode, largest_id
        self._forget()

    def _forget(self) -> None:
        self._places: dict[str, int] = {}
        self._ids, self._counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def of_texts(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the bounds of each text in it."""
        texts = words.distinct.to_pylist()
        if len(self._places) > KEPT_WORDS:
            self._forget()
        new = [t for t in texts if t not in self._places]
        if new:
            ids, counts = self._encode(new)
            self._places.update(zip(new, range(len(self._places), len(self._places) + len(new))))
            self._ids, self._counts = np.concatenate([self._ids, ids]), np.concatenate([self._counts, counts])
        places = np.fromiter(map(self._places.__getitem__, texts), np.int64, len(texts))[words.codes]
        ends = np.concatenate([[0], np.cumsum(self._counts[places])])
        starts = np.cumsum(self._counts) - self._counts
        return joined_runs(self._ids, starts, self._counts, places), ends[words.starts]
