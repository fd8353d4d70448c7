"""The conversation trie against one built in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from fleetlens.llm.conversation_trie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children, totals = defaultdict(list), defaultdict(list), {}
    for key in sorted(conversations):
        for depth in range(len(conversations[key]) + 1):
            members[tuple(conversations[key][:depth])].append(key)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    found = set()
    for path in sorted(members, key=len, reverse=True):
        own, below = members[path], [totals[c] for c in children[path]]
        size = len(path[-1][1].encode()) if path else 0
        totals[path] = sum(b[0] for b in below) or 1, (len(own) - 1) * size + sum(b[1] for b in below)
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(path))
        parent = members[path[:-1]][0] if path else None
        found.add((own[0], len(path), parent, len(own), len(below), *totals[path], hashlib.sha256(ends.encode()).hexdigest()))
    return found


def test_trie_equals_one_built_in_memory(spark):
    # Invented chat turns: families that part at many depths, up to 70 turns deep.
    drawn = random.Random(2)
    talks = {100: [("user", f"é{i % 3}") for i in range(70)], 200_000: []}
    for key in range(60):
        donor = talks[drawn.choice([*talks])]
        kept = donor[: drawn.randrange(len(donor) + 1)]
        talks[key * 40_000 + 1] = kept + [(drawn.choice(["user", ""]), drawn.choice(["", "yes", "no"])) for _ in range(drawn.randrange(12))]
    rows = [(key, 3 * i if i else None, role or None, text or None) for key, talk in talks.items() for i, (role, text) in enumerate(talk)]
    drawn.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no one")], TURNS)
    named = spark.createDataFrame([(key,) for key in talks], "conv_id long")
    assert {tuple(row) for row in conversation_trie(turns, named).collect()} == plain_trie(talks)


def test_repeated_turns_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (1, 0, "user", "hi"), (2, 5, "user", "hi")], TURNS)
    talks = {1: [("user", "hi")] * 2, 2: [("user", "hi")]}
    assert {tuple(row) for row in conversation_trie(turns).collect()} == plain_trie(talks)
    assert conversation_trie(turns.limit(0)).collect() == []
