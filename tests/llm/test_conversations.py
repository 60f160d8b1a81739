"""Conversation repair and the prefix trie against brute force. All chat turns here are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from emporium.llm.conversation_repair import cheapest_edits, repair_report, repaired_turns
from emporium.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def all_repairs(codes, inserts=3):
    """Every way to repair up to a few turns, by trying all edits; codes are role + 4 x fault."""

    def ways(i, roles, cost, audit, left):
        if i == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            yield cost, audit
        if left:
            for role in "ua":
                yield from ways(i, roles + role, cost + 3, audit + "I", left - 1)
        if i < len(codes):
            role, fault = codes[i] % 4, codes[i] // 4
            yield from ways(i + 1, roles, cost + 4, audit + "D", left)
            if fault in (0, 2):
                stays = cost + 3 * (fault == 2)
                yield from ways(i + 1, roles + "sua?"[role], stays, audit + "K", left)
                for new in "ua":
                    yield from ways(i + 1, roles + new, stays + 3, audit + "R", left)

    return ways(0, "", 0, "", inserts)


def test_the_cheapest_repair_is_found_among_all():
    rng = random.Random(2)
    for _ in range(150):
        codes = bytes(rng.choice([0, 1, 1, 2, 2, 3]) + 4 * rng.choice([0, 0, 0, 1, 2, 3]) for _ in range(rng.randint(0, 3)))
        assert cheapest_edits(codes) == min(all_repairs(codes)), list(codes)


def test_a_long_conversation_is_repaired_in_one_go():
    rng = random.Random(3)
    codes = bytes(rng.choice([1, 2, 2, 1, 3]) + 4 * rng.choice([0, 0, 2]) for _ in range(30_000))
    cost, audit = cheapest_edits(codes)
    assert len(audit) - audit.count("I") == len(codes)
    assert cost == sum({"D": 4, "I": 3, "R": 3, "K": 0}[e] for e in audit) + 3 * sum(c // 4 == 2 and e != "D" for c, e in zip(codes, audit.replace("I", "")))


def test_repairs_and_their_report(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 0, "user", "One?"), (2, 1, "user", "One?"), (2, 4, "assistant", "cut off"), (2, 5, "assistant", " \t"),
        (3, None, None, None), (4, 7, "assistant", "x" * 300_000 + "."),
    ]
    turns = spark.createDataFrame(rows, TURNS).withColumns({c: F.lit("clash") for c in ("part", "code", "digest", "cost")})
    also = spark.createDataFrame([(2,), (9,)], "conv_id long")
    got = {r.conv_id: r for r in repair_report(turns, also).collect()}
    assert got.keys() == {1, 2, 3, 4, 9}
    assert got[1][1:8] == (0, 0, 0, 0, 0, 0, "KKK")
    assert got[2][1:8] == (2, 1, 1, 1, 2, 11, "KDKD")
    assert got[3][1:8] == (0, 1, 0, 0, 0, 4, "D") and got[9][1:8] == (0, 0, 0, 0, 0, 0, "")
    assert got[4][1:8] == (0, 0, 0, 0, 0, 3, "IK")
    assert got[2].repaired_sha256 == hashlib.sha256(b"user:One?\nassistant:cut off").hexdigest()
    assert got[9].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    kept = [tuple(r)[1:] for r in repaired_turns(turns.where("conv_id = 4")).collect()]
    assert kept == [(0, "I", "user", ""), (1, "K", "assistant", "x" * 300_000 + ".")]
    assert repair_report(turns.limit(0)).collect() == [] == repaired_turns(turns.limit(0)).collect()


def brute_trie(conversations):
    members = {}
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            members.setdefault(tuple(conversations[conv_id][:depth]), []).append(conv_id)
    found, leaves, saved = set(), {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        children = [p for p in members if p and p[:-1] == prefix]
        leaves[prefix] = sum(leaves[p] for p in children) or 1
        saved[prefix] = sum(saved[p] for p in children) + (len(members[prefix]) - 1) * len(prefix[-1][1] if prefix else "")
        ends = ",".join(str(c) for c in members[prefix] if len(conversations[c]) == len(prefix))
        parent = members[prefix[:-1]][0] if prefix else None
        found.add((members[prefix][0], len(prefix), parent, len(members[prefix]), len(children), leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("longest", [3, 30])
def test_the_trie_equals_brute_force(spark, longest):
    rng = random.Random(longest)
    conversations = {-5: [], 7: []}
    for conv_id in range(10, 90):
        start = conversations[rng.choice(list(conversations))]
        start = start[: rng.randint(0, len(start))] if rng.random() < 0.8 else start
        more = [(rng.choice(["user", "assistant", ""]), rng.choice(["", "a", "bb", "é🙂", str(conv_id)])) for _ in range(rng.choice([0, 0, 1, longest]))]
        conversations[conv_id] = [*start, *more]
    rows = [(c, k or None, role or None, text or None) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation")], TURNS).withColumns({c: F.lit("clash") for c in ("at", "length", "t0", "level", "top", "key")})
    also = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    got = [tuple(r) for r in prefix_trie(turns, also).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_trie(conversations)
    assert prefix_trie(turns.limit(0)).collect() == []
