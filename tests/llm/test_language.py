"""Language identification against a plain count of letter sequences, on made-up texts."""

import random
import resource
from collections import Counter

import pytest

from labelsieve.llm import language as module


def counted(text):
    """Sequences of up to three letters; ``_`` marks a word's edge."""
    found = Counter()
    for word in "".join(c if c.isalpha() else " " for c in text.lower()).split():
        edged = f"_{word}_"
        for i, c in enumerate(word, 1):
            found.update([c, edged[i : i + 2], edged[i - 1 : i + 2]] + ["^" + c] * (i == 1))
    return found


def ranked(counts):
    def code(s):
        points = [1 if c in "_^" else ord(c) for c in s]
        return sum(p << 21 * i for i, p in enumerate(reversed(points)))

    return [s for s, _ in sorted(counts.items(), key=lambda x: (-x[1], code(x[0])))][:300]


def nearest(text, profiles):
    own = ranked(counted(text))
    apart = lambda theirs: sum(abs(i - theirs[s]) if s in theirs else 300 for i, s in enumerate(own))
    sums = {name: apart({s: i for i, s in enumerate(p)}) for name, p in sorted(profiles.items())}
    best = min(sums, key=sums.get) if own else "und"
    return best, 1 - sums[best] / (300 * len(own)) if own else 0.0


def made_up(rng, letters, words):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 8))) + rng.choice(["", ".", "7", "\n"]) for _ in range(words))


@pytest.mark.parametrize("size", [1 << 20, 50])
def test_equals_a_plain_out_of_place_distance(spark, monkeypatch, size):
    """Also where texts are longer than a slice."""
    monkeypatch.setattr(module, "SLICE", size)
    rng = random.Random(2)
    letters = {"aa": "abcdeéß", "bb": "abcxyzü", "cc": "efghijÀ"}
    rows = [(i, name, made_up(rng, letters[name], rng.randint(1, 80))) for i, name in enumerate(sorted(letters) * 20)]
    profiles = {name: ranked(sum((counted(t) for _, n, t in rows if n == name), Counter())) for name in letters}
    odd = [(100, "aa", None), (101, None, ""), (102, "bb", "12 .. !"), (103, None, "é"), (104, None, "日本語 abc")]
    docs = spark.createDataFrame([(i, n, t, 5) for i, n, t in rows], "id int, lang string, text string, score int").repartition(3)
    learned = module.learn_profiles(docs)
    tried = spark.createDataFrame([(i, n, t, 5) for i, n, t in rows + odd], docs.schema)
    got = {r.id: (r.lang_pred, round(r.score, 9)) for r in module.identify(tried, learned).collect()}
    assert got == {i: (b, round(s, 9)) for i, _, t in rows + odd for b, s in [nearest(t or "", profiles)]}


def test_memory_for_a_very_long_text():
    """Fifty million characters stay within a budget of a few bytes each."""
    text = "the quick brown fox " * 2_500_000
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    (distinct, counts), = module._counts_of_each([text])
    assert counts.max() == 5_000_000 and len(distinct) < 100
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 400_000
