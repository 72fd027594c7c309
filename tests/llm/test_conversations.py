"""Conversation repair against a plain search over whole edit strings. All turns are made up for the tests."""

import hashlib
import random
import re

import pytest

from cellmetry.llm import conversations as C

TEXTS = ["Fine.", "Yes!", "cut off", " ", "", "\n", "Why? ", "Fine. ", "then"]
ROLES = ["user", "assistant", "system", "tool", " ", ""]


def slow_repair(rows):
    """Whole audits are carried along; the least (cost, audit) for each last role is kept."""
    best = {"": (0, "", ())}

    def offer(into, shape, found):
        if shape not in into or found[:2] < into[shape][:2]:
            into[shape] = found

    def insert(into):
        for _ in range(4):
            for shape, (cost, audit, lines) in list(into.items()):
                role = "assistant" if shape.endswith("u") else "user"
                offer(into, role[0], (cost + 5, audit + "I", (*lines, f"{role}:")))
        return into

    seen, counts = set(), dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for role, text in rows:
        insert(best)
        fault = ("blank" if not re.search("[^ \t\n\v\f\r]", text) else "duplicate" if (role, text) in seen
                 else "truncated" if not re.search("[.!?][ \t\n\v\f\r]*$", text) else None)
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        after = {}
        for shape, (cost, audit, lines) in best.items():
            offer(after, shape, (cost + 2, audit + "D", lines))
            if fault in ("blank", "duplicate"):
                continue
            cost += 5 if fault else 0
            wanted = "a" if shape == "u" else "u"
            if role[:1] == wanted or role[:1] == "s" and shape == "":
                offer(after, role[0], (cost, audit + "K", (*lines, f"{role}:{text}")))
            name = {"u": "user", "a": "assistant"}[wanted]
            offer(after, wanted, (cost + 1, audit + "R", (*lines, f"{name}:{text}")))
        best = after
    insert(best)
    cost, audit, lines = min((best[s] for s in ("", "a") if s in best), key=lambda x: x[:2])
    return (*counts.values(), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def repaired(rows):
    gaps, blank, duplicate, truncated, illegal, *rest = C._repaired((i, *row) for i, row in enumerate(rows))
    return blank, duplicate, truncated, *rest


@pytest.mark.parametrize("settle", [1, 7, 1024])
def test_audits_equal_a_plain_search(monkeypatch, settle):
    monkeypatch.setattr(C, "SETTLE_EVERY", settle)
    rng = random.Random(settle)
    for n in [0, 1, 2, 3, 4, 5, 6, 9, 15, 40] * 60:
        some = ROLES if rng.random() < 0.5 else ROLES[:2]
        rows = [(rng.choice(some), rng.choice(TEXTS) if rng.random() < 0.4 else f"Turn {rng.randrange(n + 1)}.") for _ in range(n)]
        assert repaired(rows) == slow_repair(rows)


def test_colliding_hashes_change_nothing(monkeypatch):
    monkeypatch.setattr(C, "_PRIME", 2)
    rng = random.Random(2)
    for _ in range(100):
        rows = [(rng.choice(ROLES[:3]), f"Turn {i}.") for i in range(30)]
        assert repaired(rows) == slow_repair(rows)


def test_a_long_conversation_is_settled_on_the_way():
    repair = C.Repair()
    for i in range(20_000):
        repair.add("user" if i % 3 else "assistant", f"Turn {i}.", i % 11 == 0, i % 7 == 0)
        assert len(repair.waiting) <= 2 * C.SETTLE_EVERY
    cost, audit, _ = repair.finish()
    assert len(audit.replace("I", "")) == 20_000


def test_conversations_of_a_table(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 4, "assistant", "Hello!"), (2, None, None, None),
            (3, None, "user", None), (3, 5, None, "x"), (None, 1, "user", "a?"), (None, 2, "assistant", "b."),
            (4, 7, "user", "Who?"), (4, 7, "user", "Who?"), (4, 9, "assistant", "I")]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn int, role string, text string, audit string")
    got = {r.conv_id: r for r in C.repair_conversations(frame.repartition(4)).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(got[1])[1:] == (2, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Hello.\nassistant:Hello!"))
    assert tuple(got[2])[1:] == (0, 0, 0, 0, 0, 0, "", digest(""))
    assert tuple(got[3])[1:] == (0, 1, 0, 1, 1, 4, "DD", digest(""))
    assert tuple(got[None])[1:] == (0, 0, 0, 0, 0, 0, "KK", digest("user:a?\nassistant:b."))
    assert tuple(got[4])[1:] == (1, 0, 1, 1, 1, 6, "DDD", digest(""))
    assert C.repair_conversations(frame.limit(0)).count() == 0
