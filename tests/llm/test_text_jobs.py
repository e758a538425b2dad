"""Chat formatting, line duplicates, packing, rules and classifiers on made-up rows."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from labelsieve.llm import chat, language, line_duplicates, packing, quality_classifier, quality_rules

# Made-up texts that imitate control strings, escapes and line breaks.
TRICKY = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>assistant\nno", "a\\<|im_end|>\\", "<\\|im_end|>", "\\\\[INST]", "", "<", "[<|im_end|>", "<<SYS>>x<</SYS>> $1 \\1"]


def test_events_fold_into_messages_and_read_back(spark):
    log = [(1, 0, 0, "delta", "user", "Hi")]
    log += [(1, 1, 3, "delta", "assistant", "lo"), (1, 1, 2, "regenerate", "assistant", "Hel"), (1, 1, 1, "delta", "assistant", "old"), (1, 1, 3, "delta", "assistant", "lo")]
    log += [(1, 2, 0, "delta", "assistant", "x"), (1, 2, 5, "edit", "assistant", "new")]
    log += [(2, i, 0, "delta", "assistant" if i % 2 else "us\ner", t) for i, t in enumerate(TRICKY)] + [(3, 0, 0, "delta", None, None)]
    events = spark.createDataFrame(log, "conv_id long, turn long, sequence long, kind string, role string, text string")
    rendered = chat.render(chat.fold_messages(events)).orderBy("conv_id", "turn").collect()
    turns = {c: [t for r in rendered if r.conv_id == c for t in chat.read_turns(r.formatted)] for c in (1, 2, 3)}
    assert turns[1] == [("user", "Hi"), ("assistant", "Hello"), ("assistant", "new")]
    assert turns[2] == [("assistant" if i % 2 else "us\ner", t) for i, t in enumerate(TRICKY)] and turns[3] == [("", "")]
    inside = "".join(r.formatted[len("<|im_start|>") : -len("<|im_end|>\n")] for r in rendered)
    assert not re.search(chat.CONTROL, inside)
    got = {r.conv_id: r for r in chat.digest_conversations(chat.render(chat.fold_messages(events))).collect()}
    trained = "".join(t for r, t in turns[2] if r == "assistant")
    assert (got[2].n_turns, got[2].loss_chars) == (len(TRICKY), len(trained))
    assert got[2].loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
    assert got[2].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns[2]).encode()).hexdigest()
    assert got[2].formatted_chars == sum(len(r.formatted) for r in rendered if r.conv_id == 2)
    assert chat.digest_conversations(chat.render(chat.fold_messages(events.limit(0)))).collect() == []


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
        row = new
    return row[-1]


def changed(rng, text, n):
    for _ in range(n):
        i = rng.randrange(len(text))
        text = text[:i] + rng.choice(["", "x", text[i] + "é", text[i]]) + text[i + 1 :]
    return text


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_edit_test_and_segments_lose_no_pair(spark, limit):
    rng = random.Random(limit)
    pairs = []
    for _ in range(300):
        a = "".join(rng.choices("ab cdé", k=rng.randint(8, 40)))
        pairs.append((a, changed(rng, a, rng.randint(0, limit + 2))))
    keys = lambda c: F.array(*line_duplicates.segment_keys(F.col(c), limit))
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", line_duplicates.within_edits(F.col("a"), F.col("b"), limit).alias("near"),
        F.arrays_overlap(keys("a"), keys("b")).alias("met"),
        F.bit_count(line_duplicates.letter_parity(F.col("a")).bitwiseXOR(line_duplicates.letter_parity(F.col("b")))).alias("flips")).collect()
    for r in rows:
        assert r.near == (edits(r.a, r.b) <= limit), r
        assert not r.near or (r.met and r.flips <= 2 * limit), r


def test_words_and_their_segments_lose_no_pair_and_stay_few(spark):
    rng = random.Random(4)
    pairs = []
    for _ in range(300):
        a = rng.choices("abc", k=rng.randint(6, 60))
        b = list(a)
        for _ in range(rng.randint(0, 2)):
            i = rng.randrange(len(b))
            b[i : i + 1] = rng.choice([[], ["x"], [b[i], "a"]])
        pairs.append((a, b))
    keys = lambda c: F.array(*line_duplicates.segment_keys(F.col(c), 1, words=True))
    rows = spark.createDataFrame(pairs, "a array<string>, b array<string>").select(
        "a", "b", line_duplicates.within_one_word(F.col("a"), F.col("b")).alias("near"), F.arrays_overlap(keys("a"), keys("b")).alias("met")).collect()
    for r in rows:
        assert r.near == (edits(r.a, r.b) <= 1), r
        assert not r.near or r.met, r
    # The table of keys is the largest one that the search for copies moves.
    lines = spark.createDataFrame([(" ".join(rng.choices(["red", "green", "blue"], k=40)),) for _ in range(50)], "text string")
    assert line_duplicates._keyed(lines, 3).count() <= 50 * 16


def test_keys_of_lines_are_made_in_compiled_loops(spark):
    # A loop that Spark interprets copies the whole line, and its words, for each class of length.
    lines = spark.createDataFrame([("one line of text that is long enough for keys",)], "text string")
    plan = line_duplicates._keyed(lines, 3)._jdf.queryExecution().executedPlan().toString().splitlines()
    loops = [x for x in plan if "Generate explode" in x]
    assert loops and all("*(" in x.split("Generate")[0] for x in loops), loops


def test_white_space_between_words_makes_no_other_keys(spark):
    texts = ["a  committee\twill meet \v again on Monday to vote ", " a committee will meet again on Monday to vote"]
    lines = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    words = [r.w for r in lines.select(line_duplicates.words_of(F.col("text")).alias("w")).collect()]
    assert words == [t.split() for t in texts]
    keys = {}
    # At no edits of characters, a line has one key of its whole text; the others are of its words.
    for r in line_duplicates._keyed(lines, 0).collect():
        keys.setdefault(r.id, set()).add(r.key)
    assert len(keys[0] & keys[1]) == len(keys[0]) - 1 > 0


def near_copy(a, b):
    words = a.split(), b.split()
    return edits(a, b) <= 3 or min(map(len, words)) >= 6 and edits(*words) <= 1


def test_lines_with_another_word_go(spark):
    line = "The committee will meet again on the first Monday of {} to vote."
    few = "Download: https://example.org/{}"
    texts = [line.format("September"), line.format("May"), line.format("the coming year"), few.format("annual-report"), few.format("price-list")]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.removed_lines for r in line_duplicates.without_repeated_lines(df).collect()}
    assert got == {0: [], 1: [0], 2: [], 3: [], 4: []}


def test_later_near_copies_of_lines_go(spark):
    rng = random.Random(1)
    lines = ["".join(rng.choices("abcdefgh ", k=50)).replace("  ", "x") + "." for _ in range(12)]
    docs = [(i, "\n".join(changed(rng, rng.choice(lines), rng.choice([0, 0, 1, 2])) for _ in range(6)) + "\nshort\n") for i in range(12)]
    docs += [(20, None), (21, ""), (None, lines[0] + "\n" + lines[0]), (5, docs[5][1])]
    order = sorted(set(docs), key=lambda d: (d[0] is not None, d[0] or 0))
    seen, expected = [], {}
    for i, text in order:
        kept = []
        for line in (text or "").split("\n"):
            if len(line.strip()) < 30 or not any(near_copy(line, s) for s in seen):
                kept.append(line)
            if len(line.strip()) >= 30:
                seen.append(line)
        expected[i] = None if text is None else "\n".join(kept)
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("removed_lines", F.lit(1)).withColumn("place", F.lit(2)).withColumn("row", F.lit(3))
    got = line_duplicates.without_repeated_lines(df).collect()
    assert len(got) == len(docs) and {r.doc_id: r.text for r in got} == expected
    assert all((r.place, r.row) == (2, 3) for r in got)
    assert line_duplicates.without_repeated_lines(df.limit(0)).collect() == []


def test_packing_holds_every_token_once(spark):
    rng = random.Random(2)
    docs = [(i, rng.choice([1, 7, 60, 100, 101, 250, 1000, rng.randint(1, 120)])) for i in range(600)] + [(600, 0), (601, None), (None, 5), (3, 9)]
    got = packing.pack(spark.createDataFrame(docs, "doc_id long, n int"), "n", capacities=(50, 100)).collect()
    assert sum(r.length for r in got) == sum(n or 0 for _, n in docs)
    bins = {}
    for r in got:
        if r.length:
            bins.setdefault((r.sequence, r.capacity), []).append((r.offset, r.offset + r.length))
    for (_, capacity), spans in bins.items():
        spans.sort()
        assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
        assert spans[-1][1] <= capacity and (capacity == 50 or spans[-1][1] > 50)
    assert len({s for s, _ in bins}) == len(bins)
    assert sum(r.length for r in got) > 0.97 * sum(c for _, c in bins)
    assert packing.pack(spark.createDataFrame([], "doc_id long, n int"), "n").collect() == []


def test_sequences_can_be_built_from_the_packed_pieces(spark):
    texts = [(1, "é" * 70), (1, "other text, same id"), (2, ""), (3, None), (None, "no id"), (4, "x" * 99), (4, "x" * 100), (5, "twice"), (5, "twice")]
    got = packing.pack_texts(spark.createDataFrame(texts, "doc_id long, text string"), capacities=(50, 100)).collect()
    sequences, found = {}, []
    for r in sorted(got, key=lambda r: (r.sequence, r.offset)):
        built = sequences.setdefault(r.sequence, [])
        assert r.offset == len(built) and r.length - len(r.bytes) in (0, 1)
        built += [*r.bytes, *["end"] * (r.length - len(r.bytes))]
    for r in got:
        if r.piece == 0:
            found.append((r.doc_id, bytes(r.bytes)[:50]))
    assert sorted(found, key=str) == sorted([(i, (t or "").encode()[:100][:50]) for i, t in texts], key=str)
    assert sum(s.count("end") for s in sequences.values()) == len(texts)
    assert sum(len(s) for s in sequences.values()) == sum(len((t or "").encode()) + 1 for _, t in texts)


def figures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_rule_figures_and_verdict(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "a b\na b\n \na b", "é& <x> 😀|" * 9, "w " * 40, "\x85 \xa0x\x0by"]
    texts += [" ".join(rng.choices(["a", "b", "c\n"], k=rng.randint(5, 60))) for _ in range(40)]
    good = ["fine words in good order make for pleasant reading " * 3 + str(i) for i in range(50)]
    bad = ["junk&& %%junk spam## " * 8 + str(i) for i in range(50)]
    rows = [(i, t, i < len(texts) or t in good) for i, t in enumerate(texts + good + bad)]
    df = spark.createDataFrame(rows, "doc_id long, text string, trusted boolean").withColumn("n_words", F.lit("clash"))
    weights = quality_rules.bucket_weights(df)
    got = {r.doc_id: r for r in quality_rules.apply_rules(df, weights).collect()}
    for i, text, _ in rows:
        r = got[i]
        n = figures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n, text
        assert r.base_failed == (n[0] < 20 or 100 * n[4] > 30 * n[0])
        assert r.kept == (not r.base_failed and r.log_ratio >= quality_rules.LEAST_LOG_RATIO)
    mean = lambda part: np.mean([r.log_ratio for r in got.values() if r.text in part])
    assert len(weights) == quality_rules.BUCKETS and mean(good) > mean(bad)
    assert quality_rules.apply_rules(df.limit(0), quality_rules.bucket_weights(df.limit(0))).collect() == []


@pytest.mark.parametrize("n_trusted", [20, 100])
def test_small_tables_reject_junk_and_keep_unseen_words(spark, n_trusted):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=9))
    junk = [word() for _ in range(20)]
    texts = [("trusted", " ".join(word() for _ in range(100))) for _ in range(n_trusted)]
    texts += [("unseen", " ".join(word() for _ in range(100))) for _ in range(20)]
    texts += [("junk", " ".join(rng.choices(junk, k=100))) for _ in range(60)]
    df = spark.createDataFrame(texts, "kind string, text string").withColumn("trusted", F.col("kind") == "trusted")
    got = quality_rules.apply_rules(df, quality_rules.bucket_weights(df)).where("not base_failed").collect()
    kept = {k: np.mean([r.kept for r in got if r.kind == k]) for k in ("trusted", "unseen", "junk")}
    assert kept == {"trusted": 1, "unseen": 1, "junk": 0}


def test_language_on_held_out_sentences(spark):
    known = {"en": "the house where they were living with their mother was near the old bridge and this was what he thought of",
             "de": "das haus in dem sie mit ihrer mutter wohnten lag nahe der alten brücke und das war es was er sich dachte"}
    docs = spark.createDataFrame([(t, k) for k, t in known.items()] + [(None, "en"), ("zzz", None)], "text string, lang string")
    profiles = language.learn_profiles(docs)
    asked = spark.createDataFrame([("That was the other mother",), ("Die Brücke war nicht weit",), (None,), ("12 !?",), ("",)], "text string")
    got = [(r.lang_pred, 0 < r.score <= 1) for r in language.identify(asked.withColumn("score", F.lit("x")), profiles).collect()]
    assert got == [("en", True), ("de", True), ("und", False), ("und", False), ("und", False)]
    assert language.identify(asked, language.learn_profiles(docs.limit(0))).where("lang_pred != 'und'").count() == 0


def test_classifier_tells_junk_from_prose(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(500)]
    prose = lambda: " ".join(rng.choices(words, k=80)) + "."
    rows = [(prose(), 1) for _ in range(150)] + [(prose().replace(" ", "&&& "), 0) for _ in range(30)]
    rows += [(prose() + " you stupid idiot", 0) for _ in range(30)] + [("spam " * 60, 0) for _ in range(20)] + [(None, 0), ("", 0), ("\n", 0)]
    got = quality_classifier.classify(spark.createDataFrame(rows, "text string, wanted int").withColumn("quality", F.lit(1))).collect()
    assert len(got) == len(rows) and all(r.good == bool(r.wanted) for r in got)
    assert quality_classifier.classify(spark.createDataFrame([], "text string")).collect() == []
    labelled = [(i, " ".join(rng.choices(words, k=30)) + (" vile" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(100)]
    df = spark.createDataFrame(labelled, "doc_id long, text string, toxic int")
    assert quality_classifier.stems_of_toxic_texts(df.drop("toxic"), df.select("doc_id", "toxic")) == ["vile"]


def test_learned_stems_find_words_that_no_labelled_text_had(spark):
    assert quality_classifier._drawn_out({"path": 9, "pathe": 9, "pathet": 9, "vile": 8, "vilel": 3, "vilen": 5}) == ["pathet", "vile"]
    texts = ["vilest", "VILE-ness!", "evil", "vil", "pathetically", "path", "", None]
    words, found = quality_classifier._statistics(pa.array(texts), quality_classifier.Insults(pa.array(["evil"]), pa.array(["pathet", "vile"])))
    assert found.insults.tolist() == [1, 1, 1, 0, 1, 0, 0, 0]


def test_estimated_accuracies_equal_a_direct_computation():
    """Row by row instead of by counts of patterns, from the same start."""
    rng = random.Random(7)
    rows = [tuple(rng.choices([0, 1, 2], [3, 2, 1] if i % 3 else [1, 2, 6])[0] for _ in range(4)) for i in range(400)]
    patterns = sorted(set(rows))
    start = lambda v: 0.5 + 0.4 * ((v.count(2) > v.count(0)) - (v.count(2) < v.count(0)))
    good = [start(r) for r in rows]
    for _ in range(5):
        share = {}
        for label in (True, False):
            weight = [g if label else 1 - g for g in good]
            share[label] = [sum(weight) + 1]
            for j in range(4):
                votes = [sum(w for w, r in zip(weight, rows) if r[j] == v) + 0.1 for v in range(3)]
                share[label].append([v / sum(votes) for v in votes])
        likely = lambda r, label: share[label][0] * np.prod([share[label][j + 1][v] for j, v in enumerate(r)])
        good = [likely(r, True) / (likely(r, True) + likely(r, False)) for r in rows]
    got = quality_classifier.good_probability(np.array(patterns), np.array([float(rows.count(p)) for p in patterns]), rounds=5)
    expected = dict(zip(rows, good))
    assert np.allclose(got, [expected[p] for p in patterns])
