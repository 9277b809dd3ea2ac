"""The prefix trie of conversations, against a walk over small invented ones."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from coinlake.llm import prefixes


def _turns(seed: int) -> list[tuple]:
    """Made-up conversations with common openings, copies, early ends, and turns without number, role or text."""
    rng = random.Random(seed)
    rows = []
    for conv_id in rng.sample(range(-40_000, 40_000), 60):
        for turn in range(rng.randint(1, 6)):
            text = rng.choice(["hi there", "hi there", " how are\tyou ", "", None, "x\x00 é"])
            rows.append((conv_id, None if turn == 0 and rng.random() < 0.3 else turn, rng.choice(["user", "user", None]), text, "extra"))
    rng.shuffle(rows)
    return rows


def _expected(conversations: dict[int, tuple]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])

    def below(node: tuple) -> tuple[int, int]:
        parts = [below(child) for child in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        return sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts)

    rows = []
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if conversations[i] == node)
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), *below(node),
                     sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("bits", [14, 3])
def test_nodes_equal_a_walk(spark, monkeypatch, bits):
    monkeypatch.setattr(prefixes, "ENDS_BITS", bits)
    rows = _turns(bits)
    by_id = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        by_id[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    conversations = {i: tuple((role, text) for *_, role, text in sorted(turns)) for i, turns in by_id.items()}
    frame = spark.createDataFrame(rows + [(None, 0, "user", "no id", "")], "conv_id long, turn int, role string, text string, key string")
    got = prefixes.conversation_trie(prefixes.as_sequences(frame.repartition(3)))
    assert sorted(map(tuple, got.collect()), key=str) == _expected(conversations)


def test_conversations_without_turns_end_at_the_root(spark):
    schema = "conv_id int, turns array<struct<role string, text string>>"
    turn = ("user", "two words")
    rows = {7: (), 9: (), 8: (turn,), 3: (turn, turn)}
    frame = spark.createDataFrame([(i, list(t) or None) for i, t in rows.items()], schema)
    assert sorted(map(tuple, prefixes.conversation_trie(frame).collect()), key=str) == _expected(rows)
    assert prefixes.conversation_trie(frame.limit(0)).count() == 0
    only = prefixes.conversation_trie(frame.where("conv_id = 7")).collect()
    assert [tuple(r) for r in only] == _expected({7: ()})
