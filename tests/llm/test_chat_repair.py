"""Conversation repair against a search over all edits. All conversations are made up for the tests."""

import hashlib
import heapq
import random

import numpy as np

from labelsieve.llm import chat_repair as module

FOLLOWS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
ROLES = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """Least (cost, edits, repaired rows) for rows of (role, text, must go, cut short)."""
    front, seen = [(0, "", 0, "", ())], set()
    while front:
        cost, edits, i, last, out = heapq.heappop(front)
        if i == len(rows) and last in ("", "a"):
            return cost, edits, out
        if (i, last) in seen:
            continue
        seen.add((i, last))
        turns = [r for r in "ua" if r in FOLLOWS[last]]
        for r in turns:
            heapq.heappush(front, (cost + 2, edits + "I", i, r, (*out, (ROLES[r], ""))))
        if i < len(rows):
            role, text, gone, cut = rows[i]
            heapq.heappush(front, (cost + 3, edits + "D", i + 1, last, out))
            if not gone:
                if role[:1] in FOLLOWS[last]:
                    heapq.heappush(front, (cost + cut, edits + "K", i + 1, role[0], (*out, (role, text))))
                for r in turns:
                    heapq.heappush(front, (cost + 2 + cut, edits + "R", i + 1, r, (*out, (ROLES[r], text))))


def report(rows):
    """As ``conversation_reports``, for rows of (turn, role, text)."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, marked, seen = [0, 0, 0], [], set()
    for _, role, text in rows:
        stripped = text.strip(" \t\n\v\f\r")
        fault = 0 if not stripped else 1 if (role, text) in seen else 2 if stripped[-1] not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            faults[fault] += 1
        marked.append((role, text, fault in (0, 1), fault == 2))
    turns = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, edits, out = cheapest(marked)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *faults, illegal, cost, edits, digest)


def test_least_edits_of_every_kind():
    rng = random.Random(4)
    rows = [("", "", True, False)] + [(r, "", False, cut) for r in ("system", "user", "assistant", "tool") for cut in (False, True)]
    for _ in range(3000):
        kinds = [rng.randrange(9) for _ in range(rng.randrange(14))]
        cost, edits = module.cheapest_edits(np.array(kinds, np.uint8))
        assert (cost, "".join(edits)) == cheapest([rows[k] for k in kinds])[:2]


def test_reports_equal_a_search(spark):
    rng = random.Random(7)
    texts = ["Yes.", "No!", "Why", "", " \n", "é?  ", None, "a", "b."]
    chats = {i: [(rng.choice([None, *range(9)]), rng.choice(["system", "user", "assistant", "tool", "", None]), rng.choice(texts))
                 for _ in range(rng.randrange(1, 12))] for i in [None, *range(150)]}
    chats[900] = [(0, "user", "Same.")] * 700 + [(t, "assistant", f"{t}.") for t in range(2, 900)]
    rows = [(i, *row, "kept out") for i, own in chats.items() for row in own]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, step string").repartition(5)
    edits = module.repair_conversations(df)
    got = {r[0]: tuple(r[1:]) for r in module.conversation_reports(edits).collect()}
    assert got == {i: report(own) for i, own in chats.items()}
    assert edits.where("conv_id = 900 and edit = 'D'").count() > 600


def test_repaired_rows_and_empty_table(spark):
    schema = "chat string, turn int, role string, text string"
    rows = [("x", 1, "assistant", "Hello."), ("y", 1, "system", "Be kind."), ("y", 2, "assistant", "Yes."), ("y", 3, "assistant", "So.")]
    df = spark.createDataFrame(rows, schema)
    got = [(r.chat, r.edit, r.role, r.text) for r in module.repair_conversations(df, "chat").orderBy("chat", "step").collect()]
    assert got == [("x", "I", "user", ""), ("x", "K", "assistant", "Hello."),
                   ("y", "K", "system", "Be kind."), ("y", "R", "user", "Yes."), ("y", "K", "assistant", "So.")]
    assert module.conversation_reports(module.repair_conversations(df.limit(0), "chat"), "chat").count() == 0
