"""The tree of shared beginnings against whole conversations, on chats made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from hanprep.llm import prefix_trie as trie

TURNS = "conv_id bigint, turn bigint, role string, text string, depth int, mark string"
HEADS = "conv_id bigint, base_id bigint, head_turns int"


def rebuilt(rows: list[tuple], heads: dict[int, tuple[int, int]]) -> dict[int, list[tuple[str, str]]]:
    stored = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            stored[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv: [t[2:] for t in sorted(turns)] for conv, turns in stored.items()}
    return {conv: own.get(heads[conv][0], [])[:heads[conv][1]] + turns[heads[conv][1]:]
            if conv in heads else turns for conv, turns in own.items()}


def all_nodes(chats: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    result = set()
    for node, convs in members.items():
        under = [n for n in members if n[:len(node)] == node]
        children = [n for n in under if len(n) == len(node) + 1]
        leaves = [n for n in under if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode().split()) for n in under if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(chats[c]) == len(node))
        result.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return result


@pytest.mark.parametrize("block", [2, trie.BLOCK])
def test_nodes_equal_those_of_whole_conversations(spark, monkeypatch, block):
    monkeypatch.setattr(trie, "BLOCK", block)
    chance = random.Random(7)
    rows = [(conv, chance.choice([None, *range(6)]), chance.choice(["user", "assistant", None]),
             chance.choice(["a", "b c", " ", "", None, "user"]), 1, "x")
            for conv in range(60) for _ in range(chance.choice([1, 2, 3, 9]))]
    rows += [(100, turn, "user", "same", 1, "x") for turn in range(30)]
    rows += [(101, turn, "user", "same", 1, "x") for turn in range(25)] + rows[:3] + [(None, 1, "user", "a", 1, "x")]
    heads = {conv: (conv - conv % 7, chance.randint(0, 3)) for conv in range(0, 60, 2)}
    heads |= {5: (999, 2), 100: (101, 28), 101: (100, 5)}
    found = trie.prefix_trie(spark.createDataFrame(rows, TURNS),
                             spark.createDataFrame([(c, *h) for c, h in heads.items()], HEADS)).collect()
    assert {tuple(r) for r in found} == all_nodes(rebuilt(rows, heads))
    assert len(found) == len({tuple(r) for r in found})


def test_no_conversations(spark):
    assert trie.prefix_trie(spark.createDataFrame([], TURNS), spark.createDataFrame([], HEADS)).count() == 0
