"""Conversation repair against a plain search over all edits."""

import random
from hashlib import sha256

import pytest

from basinframe.llm import conversations

SPACE = " \t\n\x0b\x0c\r"
FIELDS = "conv_id long, turn long, role string, text string, `_id` string"


def search(rows):
    """Cheapest (cost, audit) by trying every edit of every turn, least audit of equals, and the repaired turns."""
    grammar = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
    names = {"u": "user", "a": "assistant"}
    faults, seen = [], set()
    for role, text in rows:
        bare = text.strip(SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    best = {0: (0, "", ())}

    def offer(into, state, candidate):
        if state not in into or candidate[:2] < into[state][:2]:
            into[state] = candidate

    def with_inserts(states):
        for _ in range(3):
            for state, (cost, audit, out) in list(states.items()):
                for role in "ua":
                    if (state, role) in grammar:
                        offer(states, grammar[state, role], (cost + 3, audit + "I", (*out, (names[role], ""))))
        return states

    for (role, text), fault in zip(rows, faults):
        after = {}
        for state, (cost, audit, out) in with_inserts(best).items():
            offer(after, state, (cost + 4, audit + "D", out))
            if fault in ("blank", "duplicate"):
                continue
            more = 3 if fault else 0
            if (state, role[:1]) in grammar:
                offer(after, grammar[state, role[:1]], (cost + more, audit + "K", (*out, (role, text))))
            for other in "ua":
                if (state, other) in grammar:
                    offer(after, grammar[state, other], (cost + 3 + more, audit + "R", (*out, (names[other], text))))
        best = after
    cost, audit, out = min((c for s, c in with_inserts(best).items() if s in (0, 3)), key=lambda c: c[:2])
    pairs = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), pairs, cost, audit), out


def compare(spark, rows):
    turns = spark.createDataFrame([(c, t, r, x, "extra") for c, t, r, x in rows], FIELDS)
    repair = conversations.repaired(turns)
    reports = {r[0]: tuple(r)[1:] for r in repair.conversations.collect()}
    digests = dict(map(tuple, conversations.digests(repair.turns).collect()))
    by_id = {}
    for c, t, r, x in sorted(rows, key=lambda r: (str(r[0]), r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        by_id.setdefault(c, []).append((r or "", x or ""))
    assert reports.keys() == by_id.keys()
    for key, some in by_id.items():
        report, out = search(some)
        assert reports[key] == report, (key, some)
        text = "\n".join(f"{role}:{text}" for role, text in out)
        assert digests.get(key, sha256(b"").hexdigest()) == sha256(text.encode()).hexdigest(), key


@pytest.mark.parametrize("bits", [13, 1])
def test_repair_matches_a_plain_search(spark, monkeypatch, bits):
    """Also with segments of two turns.  The turns are made up for the test."""
    monkeypatch.setattr(conversations, "SEGMENT_BITS", bits)
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "cut off", " ", "", None, "A. ", "ends. \n"]
    rows = [(c, rng.choice([None, *range(12)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]),
             rng.choice(texts + [f"Text {i}." for i in range(9)])) for c in range(120) for _ in range(rng.randrange(1, 11))]
    rows += [(None, 1, "user", "Hello."), (None, 2, "assistant", "Hello."), (500, 1, "user", "x." * 200_000)]
    compare(spark, rows)


def test_repair_of_long_runs(spark):
    """One conversation of many equal roles, and an empty table.  The turns are made up for the test."""
    compare(spark, [(1, t, "user" if t % 50 else "assistant", f"Line {t // 2}.") for t in range(600)])
    empty = conversations.repaired(spark.createDataFrame([], FIELDS))
    assert empty.conversations.count() == empty.turns.count() == conversations.digests(empty.turns).count() == 0
