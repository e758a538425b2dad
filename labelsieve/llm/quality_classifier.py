"""Quality classifier trained without labelled texts.

Simple rules vote on every document or abstain. Expectation-maximisation over
the counts of all vote patterns estimates how often each rule is right, which
gives every pattern a probability of being good. With these as labels, a linear
scorer over hashed features is fitted on a bounded sample; it scores all texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelsieve.llm.words import Words, pieces, split_words, word_hashes

SAMPLE_ROWS = 20_000
BUCKETS = 1 << 18
LEAST_SCORE = 0.5

# Toxic texts that a learned stem needs, and their least share of the texts that use it
# and one more, harmless one: a few texts prove little.
LEAST_TEXTS = 5
LEAST_SHARE = 0.8
# Characters of a stem. Shorter ones start too many words; longer ones hardly occur in other forms.
STEM_LENGTHS = range(4, 13)

# English words that insult a person; a text that uses them is not wanted.
INSULTS = [
    "bastard", "bitch", "clown", "coward", "creep", "cretin", "dimwit", "disgusting", "dumb", "dumbass", "fool",
    "freak", "garbage", "idiot", "idiotic", "idiots", "imbecile", "jerk", "liar", "loser", "losers", "lowlife",
    "moron", "moronic", "morons", "pathetic", "pig", "retard", "scum", "scumbag", "slut", "stupid", "trash",
    "ugly", "vermin", "whore", "worthless",
]

BAD, ABSTAIN, GOOD = 0, 1, 2


class Statistics(NamedTuple):
    """Counts for each text of a batch."""

    words: np.ndarray
    distinct: np.ndarray
    symbols: np.ndarray
    shouted: np.ndarray
    insults: np.ndarray
    lines: np.ndarray
    repeated_lines: np.ndarray


class Insults(NamedTuple):
    """Words that insult a person, and stems that start such words, all in lower case."""

    words: pa.Array
    stems: pa.Array


def stems_of_toxic_texts(docs: DataFrame, labels: DataFrame) -> list[str]:
    """Word stems that almost only texts labelled toxic use, learned from about
    ``SAMPLE_ROWS`` labelled documents chosen by a hash of their id. Unlike whole
    words, stems also find the forms and compounds that no labelled text had.

    Takes ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic). A stem needs
    ``LEAST_TEXTS`` toxic texts; texts that start their word hashes alike, as
    copies do, count as one. A stem covers all that start with it, and is drawn
    out as far as all its toxic texts allow, so that it starts few other words.
    """
    rated = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    share = min(1.0, SAMPLE_ROWS / max(1, rated.count()))
    few = rated.where(F.pmod(F.xxhash64(F.lit("rated"), "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    texts = docs.select("doc_id", "text").join(F.broadcast(few), "doc_id").select("toxic", "text")  # bounded by the sample
    stems = F.transform(F.sequence(F.lit(STEM_LENGTHS[0]), F.least(F.length("word"), F.lit(STEM_LENGTHS[-1]))), lambda n: F.substring("word", F.lit(1), n))
    uses = (
        texts.mapInArrow(_word_uses, "word string, alike long, toxic int").where(F.length("word") >= STEM_LENGTHS[0])
        .select(F.explode(stems).alias("stem"), "alike", "toxic").groupBy("stem", "alike").agg(F.max("toxic").alias("toxic")))
    counts = uses.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    found = counts.where((F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") >= LEAST_SHARE * (F.col("n") + 1)))
    return _drawn_out({r.stem: r.toxic for r in found.select("stem", "toxic").collect()})


def _drawn_out(stems: dict[str, int]) -> list[str]:
    """The shortest ``stems``, each continued while one longer stem has as many texts."""
    longer: dict[str, list[str]] = {}
    for s in stems:
        longer.setdefault(s[:-1], []).append(s)
    shortest = [s for s in stems if not any(s[:n] in stems for n in range(STEM_LENGTHS[0], len(s)))]
    for i, s in enumerate(shortest):
        while len(same := [t for t in longer.get(s, []) if stems[t] == stems[s]]) == 1:
            s = same[0]
        shortest[i] = s
    return sorted(shortest)


def classify(docs: DataFrame, text_column: str = "text", insults: Iterable[str] = INSULTS,
             stems: Iterable[str] = ()) -> DataFrame:
    """``docs`` with ``quality`` (probability of being good) and ``good`` (it is
    at least ``LEAST_SCORE``), which replace columns of those names.

    Statistics of votes cover all rows; the scorer is fitted on about
    ``SAMPLE_ROWS`` different texts at most, chosen by a hash. ``insults`` are
    lower-case words; any word that starts with one of ``stems`` is one too. A null text, or one without words, has quality 0.
    """
    insults = Insults(pa.array(sorted(insults), pa.string()), pa.array(sorted(stems), pa.string()))
    docs = docs.drop("quality", "good")
    texts = docs.select(F.col(text_column).alias("text"))
    patterns = texts.mapInArrow(lambda b: _patterns(b, insults), "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).collect()
    votes = np.array([[p.pattern // 3**j % 3 for j in range(len(RULES))] for p in patterns], int).reshape(-1, len(RULES))
    counts = np.array([p.n for p in patterns], float)
    labels = dict(zip([p.pattern for p in patterns], good_probability(votes, counts)))

    share = min(1.0, SAMPLE_ROWS / max(1.0, counts.sum()))
    chosen = F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(1 << 30)) < int(share * (1 << 30))
    # Copies of a text are chosen together, and could be a third of all rows.
    sample = texts.where(chosen).distinct().mapInArrow(
        lambda b: _features_and_patterns(b, insults), "pattern long, buckets binary").toArrow()
    weights = fit_scorer([np.frombuffer(b, "<i4") for b in sample["buckets"].to_pylist()],
                         np.array([labels[p] for p in sample["pattern"].to_pylist()]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text_column):
            words, found = _statistics(piece[text_column], insults)
            buckets, bounds = _features(words, found)
            score = np.where(found.words > 0, _scores(weights, buckets, bounds), 0.0)
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(score), pa.array(score >= LEAST_SCORE)],
                                             names=[*piece.schema.names, "quality", "good"])

    new = [T.StructField("quality", T.DoubleType()), T.StructField("good", T.BooleanType())]
    return docs.mapInArrow(scored, T.StructType([*docs.schema, *new]))


def _bad_if(condition: np.ndarray) -> np.ndarray:
    return np.where(condition, BAD, ABSTAIN)


def _few_different_words(s: Statistics) -> np.ndarray:
    """Vocabulary grows as a root of the length; repeated words stay far below."""
    return (s.words >= 30) & (s.distinct < 2 * s.words**0.6)


def _insulting(s: Statistics) -> np.ndarray:
    """More than one insult, or one in a short text."""
    return (s.insults > 1) | (s.insults > 0.01 * s.words)


def _unsuspicious(s: Statistics) -> np.ndarray:
    return (s.words > 0) & ~_insulting(s) & (s.symbols <= 0.02 * s.words) & (s.shouted <= 0.2 * s.words + 1) & ~_few_different_words(s)


RULES = [
    lambda s: _bad_if(s.symbols > 0.1 * s.words),
    lambda s: _bad_if(_few_different_words(s)),
    lambda s: _bad_if((s.words >= 5) & (s.shouted > 0.4 * s.words)),
    lambda s: _bad_if((s.repeated_lines >= 3) & (s.repeated_lines > 0.4 * s.lines)),
    lambda s: _bad_if(_insulting(s)),
    # Form says nothing about tone, so these speak only for texts without any of the above.
    lambda s: np.where(_unsuspicious(s) & (s.distinct > 3 * s.words**0.6), GOOD, ABSTAIN),
    lambda s: np.where(_unsuspicious(s) & (s.repeated_lines <= 0.2 * s.lines), GOOD, ABSTAIN),
]


def good_probability(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that each vote pattern means a good text, by
    expectation-maximisation from the majority of votes."""
    good = np.clip(0.5 + 0.4 * np.sign((votes == GOOD).sum(1) - (votes == BAD).sum(1)), 0.05, 0.95)
    for _ in range(rounds):
        log_odds = np.zeros(len(votes))
        for label, weight in ((1, good * counts), (-1, (1 - good) * counts)):
            log_odds += label * np.log(weight.sum() + 1)
            for j in range(votes.shape[1]):
                share = np.bincount(votes[:, j], weight, minlength=3) + 0.1
                log_odds += label * np.log(share / share.sum())[votes[:, j]]
        good = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return good


def _row_sums(values: np.ndarray, words: Words) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values[words.codes])])[words.starts])


def _bare(words: Words) -> pa.Array:
    """The letters of each distinct word."""
    return pc.replace_substring_regex(words.distinct, r"[^\p{L}]+", "")


def _word_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's different words, with the least of their hashes."""
    for piece in pieces(batches):
        words = split_words(piece["text"])
        places = np.unique(words.rows() << 32 | words.codes)
        row, word = places >> 32, places & 0xFFFFFFFF
        if not len(row):
            continue
        hashes = word_hashes(words.distinct).astype(np.int64)[word]
        first = np.flatnonzero(np.diff(row, prepend=-1))
        alike = np.repeat(np.minimum.reduceat(hashes, first), np.diff(np.append(first, len(row))))
        bare = pc.utf8_lower(_bare(words)).take(pa.array(word))
        some = pc.greater(pc.binary_length(bare), 0)
        yield pa.RecordBatch.from_arrays(
            [bare, pa.array(alike), piece["toxic"].take(pa.array(row)).cast(pa.int32())],
            names=["word", "alike", "toxic"]).filter(some)


def _insults(words: pa.Array, insults: Insults) -> np.ndarray:
    found = pc.is_in(words, insults.words.cast(words.type))
    for n in pc.unique(pc.utf8_length(insults.stems)).to_pylist():
        # A start of n characters can only equal a stem of that length, or be a whole word that is a shorter one.
        found = pc.or_(found, pc.is_in(pc.utf8_slice_codeunits(words, 0, n), insults.stems.cast(words.type)))
    return found.to_numpy(zero_copy_only=False)


def _statistics(texts: pa.Array, insults: Insults) -> tuple[Words, Statistics]:
    words = split_words(texts)
    bare = _bare(words)
    matches = lambda pattern: pc.match_substring_regex(words.distinct, pattern).to_numpy(zero_copy_only=False).astype(np.int64)
    insult = _insults(pc.utf8_lower(bare), insults).astype(np.int64)
    shouted = (pc.utf8_is_upper(bare).to_numpy(zero_copy_only=False) & (pc.utf8_length(bare).to_numpy() > 1)).astype(np.int64)
    lines = [[x for x in (t or "").split("\n") if x.strip()] for t in texts.to_pylist()]
    count = np.array([len(x) for x in lines])
    places = np.unique(words.rows() << 32 | words.codes)
    return words, Statistics(
        np.diff(words.starts), np.bincount(places >> 32, minlength=len(texts)), _row_sums(matches(r"[#*$%&|<>{}\\^~]"), words),
        _row_sums(shouted, words), _row_sums(insult, words), count, count - np.array([len(set(x)) for x in lines]))


def _votes(s: Statistics) -> np.ndarray:
    return sum(rule(s) * 3**j for j, rule in enumerate(RULES)).astype(np.int64)


def _patterns(batches: Iterator[pa.RecordBatch], insults: Insults) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        pattern, n = np.unique(_votes(_statistics(piece["text"], insults)[1]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pattern), pa.array(n)], names=["pattern", "n"])


def _features(words: Words, s: Statistics) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each text, and their bounds: its different words, and
    first its statistics in steps, in the buckets from 0 on."""
    hashed = (word_hashes(words.distinct) % np.uint64(BUCKETS - 1024)).astype(np.int64) + 1024
    places = np.unique(words.rows() << 32 | hashed[words.codes])
    size = np.maximum(s.words, 1)
    steps = [10 * s.symbols / size, 10 * s.shouted / size, 2 * np.log2(np.maximum(s.distinct, 1) / size**0.6) + 5,
             10 * s.repeated_lines / np.maximum(s.lines, 1), np.where(_insulting(s), 1 + np.minimum(s.insults, 3), 0)]
    fixed = np.stack([16 * j + np.clip(np.ceil(x), 0, 15).astype(np.int64) for j, x in enumerate(steps)], axis=1)
    row = np.repeat(np.arange(len(size)), len(steps))
    both = np.sort(np.concatenate([row << 32 | fixed.ravel(), places]))
    return (both & 0xFFFFFFFF).astype("<i4"), np.searchsorted(both, np.arange(len(size) + 1) << 32)


def _features_and_patterns(batches: Iterator[pa.RecordBatch], insults: Insults) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        words, found = _statistics(piece["text"], insults)
        buckets, bounds = _features(words, found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(_votes(found)), pa.array([buckets[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
            names=["pattern", "buckets"])


def _values(buckets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Statistics count fully; a text's words share the weight of one."""
    return np.where(buckets < 1024, 1.0, np.repeat(1 / np.sqrt(np.maximum(sizes, 1)), sizes))


def _scores(weights: np.ndarray, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(weights[buckets] * _values(buckets, np.diff(bounds)))])[bounds]
    return 1 / (1 + np.exp(-np.clip(np.diff(sums), -30, 30)))


def fit_scorer(rows: list[np.ndarray], good: np.ndarray, rounds: int = 80, rate: float = 0.3) -> np.ndarray:
    """Weights of a logistic scorer for probable labels, with steps that adapt to each weight."""
    weights, squares = np.zeros(BUCKETS), np.full(BUCKETS, 1e-8)
    if not rows:
        return weights
    buckets, sizes = np.concatenate(rows), np.array([len(r) for r in rows])
    bounds, values = np.concatenate([[0], np.cumsum(sizes)]), _values(buckets, sizes)
    for _ in range(rounds):
        error = np.repeat(_scores(weights, buckets, bounds) - good, sizes)
        slope = np.bincount(buckets, error * values, minlength=BUCKETS) / len(rows) + 1e-5 * weights
        squares += slope**2
        weights -= rate * slope / np.sqrt(squares)
    return weights
