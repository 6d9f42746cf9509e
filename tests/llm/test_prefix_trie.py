"""The prefix trie against one built with dictionaries."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from forecourt.llm import prefix_trie
from forecourt.llm.conversations import gather_turns


def plain(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n], sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
        for n, m in members.items()
    )


@pytest.mark.parametrize("shard", [1 << 20, 7])
def test_nodes_match_a_plain_trie(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD", shard)
    monkeypatch.setattr(prefix_trie, "ID_BITS", 3)
    random = np.random.default_rng(1)
    turns = [("user", "é"), ("user", "hello"), ("assistant", "hello"), ("", ""), ("u", "serhello"), (None, None)]
    conversations = {i: [turns[k] for k in random.integers(0, len(turns), random.integers(0, 6))] for i in range(-20, 200)}
    conversations |= {i: [turns[1], turns[2]] for i in range(200, 300)} | {300: [turns[1]] * 2000, 301: None}
    rows = spark.createDataFrame(list(conversations.items()), "conv_id bigint, turns array<struct<role:string,text:string>>")
    rows = rows.selectExpr("*", "1 as id", "'x' as hi", "0 as depth").repartition(4)
    found = sorted(tuple(-1 if v is None else v for v in r) for r in prefix_trie.prefix_trie(rows).collect())
    want = {c: [(r or "", t or "") for r, t in own or []] for c, own in conversations.items()}
    assert found == plain(want)
    assert prefix_trie.prefix_trie(rows.limit(0)).count() == 0


def test_slots_are_distinct_and_unknown_keys_fail():
    random = np.random.default_rng(0)
    hi, lo = random.integers(-(1 << 62), 1 << 62, (2, 5000))
    hi[:100] = 0
    table = prefix_trie.PerfectHash(hi, lo)
    assert sorted(table.slots(hi, lo).tolist()) == list(range(5000))
    with pytest.raises(KeyError):
        table.slots(hi + 1, lo)


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, "user", "first"), (1, 1, None, None), (1, 2, "user", "b"), (1, 2, "user", "b"), (2, 0, "user", ""), (None, 0, "user", "lost")]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").withColumnRenamed("conv_id", "id")
    found = {r.id: [tuple(t) for t in r.turns] for r in gather_turns(frame, id_col="id").collect()}
    assert found == {1: [("user", "first"), ("", ""), ("user", "b"), ("user", "b"), ("user", "c")], 2: [("user", "")]}
