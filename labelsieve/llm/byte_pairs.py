"""Byte-pair encoding and decoding of whole texts in array arithmetic.

The symbols of many words lie in one flat array. Each round looks up every
neighbouring pair by binary search among the sorted pair keys, finds the lowest
rank of each word, and merges those pairs in all words at once. Words that have
no pair left drop out.

Serves tokenizer files with a BPE model over bytes, a mark at the end of each
word, and no decoder. Texts are brought to composed form and lower case, and
white space is dropped.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelsieve.llm.word_tokens import WordTokens, joined_runs, separate_words
from labelsieve.llm.words import pieces

_NONE = np.iinfo(np.int64).max


def encode_and_decode(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, n_tokens, ids (little-endian, four bytes
    each) and decoded, the text that the ids stand for. ``tokenizer_json`` is
    the content of a tokenizer file. A null or empty text has no ids."""
    rows = docs.select(F.col(id_column).alias(id_column), F.col(text_column).alias("text"))
    kind = dict(rows.dtypes)[id_column]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(tokenizer_json)
        encoder = WordTokens(pairs.encode_words)
        for piece in pieces(batches):
            ids, bounds = encoder.of_texts(separate_words(piece["text"]))
            own = [ids[a:b] for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [piece[id_column], pa.array(np.diff(bounds)), pa.array([i.astype("<u4").tobytes() for i in own], pa.binary()),
                 pa.array([pairs.decode(i) for i in own], pa.string())],
                names=[id_column, "n_tokens", "ids", "decoded"])

    return rows.mapInArrow(coded, f"`{id_column}` {kind}, n_tokens long, ids binary, decoded string")


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    itself if it is printable Latin-1, otherwise the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(0x100 + others.index(b)) for b in range(256)]


class BytePairs:
    """The merges and vocabulary of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*vocabulary.items(), *self.special.items()]}
        self._special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        # \s of the file is Unicode white space, which this library spells out.
        self._parts = regex.compile(r"\n|" + split.replace(r"\s", r"\p{White_Space}"))
        characters = _byte_characters()
        self._inner = np.array([vocabulary[c] for c in characters])
        self._last = np.array([vocabulary[c + end] for c in characters])
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges])
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], order
        self._merged = np.array([vocabulary[a + b] for a, b in merges])
        used: dict[str, int] = {}
        for rank, pair in enumerate(merges):
            for symbol in pair:
                used.setdefault(symbol, rank)
        # Where a merge never makes a pair of lower rank, all of its places can be merged at once.
        self._ordered = all(used.get(a + b, rank) >= rank for rank, (a, b) in enumerate(merges))

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and how many each has. Words hold no ASCII white space."""
        owners, atoms, fixed = self._without_special(words)
        text = unicodedata.normalize("NFC", "\n".join(atoms)).replace("Σ", "σ").lower()
        parts = self._parts.findall(text)
        breaks = np.fromiter((p == "\n" for p in parts), bool, len(parts))
        atom = np.cumsum(breaks)[~breaks]
        distinct: dict[str, int] = {}
        codes = np.fromiter((distinct.setdefault(p, len(distinct)) for p in parts if p != "\n"), np.int64, len(atom))
        ids, counts = self._merge(list(distinct))
        starts = np.cumsum(counts) - counts
        sizes = np.bincount(atom, counts[codes], minlength=len(atoms)).astype(np.int64)
        flat = joined_runs(ids, starts, counts, codes)
        for at, token in reversed(fixed):  # an atom that stands for a special token is empty so far
            flat = np.insert(flat, sizes[:at].sum(), token)
            sizes[at] = 1
        return flat.astype(np.uint32), np.bincount(owners, sizes, minlength=len(words)).astype(np.int64)

    def _without_special(self, words: list[str]) -> tuple[np.ndarray, list[str], list[tuple[int, int]]]:
        """Words cut at special tokens: each piece's word, the pieces, and the special tokens by piece."""
        if not self._special.search("\n".join(words)):
            return np.arange(len(words)), words, []
        owners, atoms, fixed = [], [], []
        for i, word in enumerate(words):
            at = 0
            for m in self._special.finditer(word):
                fixed.append((len(atoms) + 1, self.special[m[0]]))
                atoms += [word[at : m.start()], ""]
                at = m.end()
            atoms.append(word[at:])
            owners += [i] * (len(atoms) - len(owners))
        return np.array(owners), atoms, fixed

    def _merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(w.encode()) for w in words], np.int64)
        if not len(sizes):
            return np.zeros(0, np.int64), sizes
        data = np.frombuffer("".join(words).encode(), np.uint8)
        symbols = self._inner[data]
        last = np.cumsum(sizes) - 1
        symbols[last] = self._last[data[last]]
        owner = np.repeat(np.arange(len(words)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            pair = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self._keys, pair), len(self._keys) - 1)
            known = (self._keys[at] == pair) & (owner[:-1] == owner[1:])
            rank = np.append(np.where(known, self._ranks[at], _NONE), _NONE)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(owner))))
            ended = lowest == _NONE
            done.append((owner[ended], symbols[ended]))
            chosen = np.flatnonzero((rank == lowest) & ~ended)
            chosen = self._apart(chosen, owner)
            symbols[chosen] = self._merged[rank[chosen]]
            stay = ~ended
            stay[chosen + 1] = False
            symbols, owner = symbols[stay], owner[stay]
        owner, symbols = (np.concatenate(x) for x in zip(*done))
        return symbols[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def _apart(self, chosen: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Places to merge, from the left, none of which takes another's symbol."""
        if not self._ordered:
            return chosen[np.flatnonzero(np.diff(owner[chosen], prepend=-1))]
        run = np.diff(chosen, prepend=-2) != 1
        begin = chosen[run][np.cumsum(run) - 1]
        return chosen[(chosen - begin) % 2 == 0]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of the ids with a space between them."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))
