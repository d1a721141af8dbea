"""Conversation repair against an exhaustive search.  All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from claimflow.llm.conversation_repair import audit_conversations, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string, fault string"
SOUND = re.compile("(s?(ua)+)?")
FULL = {"u": "user", "a": "assistant"}


def in_order(turns):
    return sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, " " if t[1] is None else t[1], " " if t[2] is None else t[2]))


def faults_of(turns):
    seen, found = set(), []
    for _, role, text in turns:
        words = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append(fault)
    return found


def cheapest(turns, faults):
    """The least cost and audit over every sequence of edits, with the turns it leaves."""
    options = []
    for (_, role, text), fault in zip(turns, faults):
        cut = fault == "truncated"
        one = [(3, "D", None)]
        if fault not in ("blank", "duplicate"):
            one += [(cut, "K", (role, text)), (2 + cut, "R", ("user", text)), (2 + cut, "R", ("assistant", text))]
        options.append(one)
    inserts = [[(0, "", ())], [(2, "I", (("user", ""),))], [(2, "I", (("assistant", ""),))]]
    inserts = [i[0] for i in inserts] + [(4, "II", (("user", ""), ("assistant", "")))]
    best = None
    for edits in itertools.product(*options):
        for added in itertools.product(inserts, repeat=len(edits) + 1):
            left = []
            for new, edit in itertools.zip_longest(added, edits):
                left += new[2]
                if edit and edit[2]:
                    left.append(edit[2])
            if SOUND.fullmatch("".join(role[:1] or "?" for role, _ in left)):
                cost = sum(e[0] for e in edits) + sum(a[0] for a in added)
                audit = "".join(a[1] + (e[1] if e else "") for a, e in itertools.zip_longest(added, edits))
                if best is None or (cost, audit) < best[:2]:
                    best = cost, audit, left
    return best


@pytest.fixture(scope="module")
def conversations():
    r = random.Random(7)
    texts = ["Hello there.", "Is it late?", "It was cut", "", " \n", "Yes!", "é", None]
    made = {}
    for conv in range(120):
        made[conv] = [
            (r.choice([None, 0, 1, 2, 3, 3, 7]), r.choice(["user", "assistant", "user", "assistant", "system", None, "tool", ""]), r.choice(texts))
            for _ in range(4 if conv % 20 == 0 else r.randrange(1, 4))
        ]
    made[None] = [(0, "user", "Who is it?"), (0, "user", "Who is it?")]
    return made


def frame(spark, conversations):
    rows = [(c, n, role, text, "x", "y") for c, turns in conversations.items() for n, role, text in turns]
    return spark.createDataFrame(rows, SCHEMA)


def test_repairs_equal_an_exhaustive_search(spark, conversations):
    turns = frame(spark, conversations)
    got = {r["conv_id"]: r for r in audit_conversations(turns).collect()}
    repaired = {}
    for r in sorted(repair_conversations(turns).collect(), key=lambda r: r["position"]):
        repaired.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert got.keys() == conversations.keys()
    for conv, made in conversations.items():
        rows = [(n, " " if role is None else role, " " if text is None else text) for n, role, text in in_order(made)]
        faults = faults_of(rows)
        cost, audit, left = cheapest(rows, faults)
        row = got[conv]
        assert (row["cost"], row["audit"]) == (cost, audit), (conv, rows)
        text = "\n".join(f"{role}:{said}" for role, said in left)
        assert row["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert repaired.get(conv, []) == left
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        numbers = [n for n, _, _ in rows if n is not None]
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
        assert row["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)


def test_long_conversations_are_repaired_like_short_ones(spark):
    """Far more turns than one integer has places for."""
    part = ["user", "assistant", "user", "user"]
    turns = [(i, part[i % 4], f"Turn {i}.") for i in range(2800)]
    row = audit_conversations(frame(spark, {1: turns})).first()
    assert (row["cost"], row["audit"], row["illegal"]) == (1400, "KKKR" * 700, 1399)
    unknown = [(i, None, f"Turn {i}.") for i in range(1001)]
    row = audit_conversations(frame(spark, {1: unknown})).first()
    assert (row["cost"], row["audit"]) == (2003, "D" + "R" * 1000)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert audit_conversations(empty).count() == 0
    assert repair_conversations(empty).count() == 0
