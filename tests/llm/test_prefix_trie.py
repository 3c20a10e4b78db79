"""The prefix tree against a plain dictionary of prefixes."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tiercast.llm import prefix_trie
from tiercast.llm.queries import conversation_prefixes


def by_hand(sequences):
    """Rows of every prefix of ``sequences`` (conversation to list of turns)."""
    members = defaultdict(list)
    for conv, turns in sorted(sequences.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved = {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        below = children[prefix]
        leaves[prefix] = sum(leaves[c] for c in below) or 1
        last = len(prefix[-1][1]) if prefix else 0
        saved[prefix] = (len(members[prefix]) - 1) * last + sum(saved[c] for c in below)
    rows = set()
    for prefix, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(sequences[c]) == len(prefix))
        parent = members[prefix[:-1]][0] if prefix else None
        rows.add((convs[0], len(prefix), parent, len(convs), len(children[prefix]), leaves[prefix], saved[prefix], sha256(ends.encode()).hexdigest()))
    return rows


def made_up(seed):
    """Made-up chats: many share their first turns, some are copies, one is long."""
    pick = random.Random(seed)
    chats = {}
    for conv in range(60):
        turns = list(chats[pick.randrange(conv)]) if conv and pick.random() < 0.7 else []
        turns = turns[: pick.randrange(5)]
        turns += [(pick.choice(["user", "assistant", ""]), pick.choice(["hi", "é ß", "", "why?"])) for _ in range(pick.randrange(4))]
        chats[conv * 7] = turns if conv != 30 else turns + [("user", "go on")] * 90
        chats[conv] = chats[conv * 7] if conv < 60 else []
    return chats


@pytest.mark.parametrize("shard_turns", [50_000, 12])
def test_nodes_are_those_of_all_prefixes(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    chats = made_up(shard_turns)
    rows = [(c, None if i == 0 else i, r or None, t or None, 1) for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id", 1)], "conv_id long, turn long, role string, text string, DEPTH int")
    found = conversation_prefixes(turns, spark.createDataFrame([(c,) for c in chats], "conv_id long"))
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(by_hand(chats), key=str)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_prefixes(empty, empty.select("conv_id")).count() == 0
