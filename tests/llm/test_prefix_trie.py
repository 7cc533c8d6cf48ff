"""The tree of shared openings against one that is built in memory. All turns are made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tribo.llm import prefix_trie
from tribo.llm.prefix_trie import SpillingQueue, prefix_nodes

TURNS = "conv_id long, turn long, role string, text string, node string, depth int, n_convs int"


def plain(rows, silent=()) -> list[tuple]:
    said = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            said[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    whole = {c: tuple(t[1:] for t in sorted(turns)) for c, turns in said.items()} | dict.fromkeys(silent, ())
    members, children, totals = defaultdict(list), defaultdict(list), {}
    for conv, turns in sorted(whole.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for path in filter(None, members):
        children[path[:-1]].append(path)
    for path in sorted(members, key=len, reverse=True):
        saved = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        below = [totals[c] for c in children[path]]
        totals[path] = sum(leaves for leaves, _ in below) or 1, saved + sum(s for _, s in below)
    ends = {p: ",".join(str(c) for c in m if len(whole[c]) == len(p)) for p, m in members.items()}
    return [
        (m[0], len(p), members[p[:-1]][0] if p else None, len(m), len(children[p]), *totals[p], sha256(ends[p].encode()).hexdigest())
        for p, m in members.items()
    ]


def found(spark, rows, silent=(), **options) -> list[tuple]:
    turns = spark.createDataFrame([(*r, "x", 1, 1) for r in rows], TURNS)
    ids = turns.select("conv_id").unionByName(spark.createDataFrame([(c,) for c in silent], "conv_id long"))
    return [tuple(r) for r in prefix_nodes(turns, ids, **options).collect()]


in_order = lambda rows: sorted(rows, key=str)


@pytest.mark.parametrize("shard_convs", [1000, 20, 1])
def test_nodes_equal_a_tree_in_memory(spark, monkeypatch, shard_convs):
    monkeypatch.setattr(prefix_trie, "PIECE", 20)
    draw = random.Random(2)
    rows = [(c, t, "user" if t % 2 else "system", f"say {draw.choice('aaaab')}") for c in range(-20, 80) for t in range(draw.randrange(1, 7))]
    rows += [(100 + c, t, "user", "the same") for c in range(40) for t in range(3)]
    rows += [(200, None, None, None), (200, 0, "", ""), (201, 5, "", None), (None, 1, "user", "lost"), (202, 1, "é", "long " * 50_000)]
    rows += [(203, 1, "user", "twice")] * 2
    silent = [300, 301]
    assert in_order(found(spark, rows, silent, shard_convs=shard_convs)) == in_order(plain(rows, silent))


def test_no_conversations_and_only_silent_ones(spark):
    assert found(spark, []) == []
    assert found(spark, [], [4, 2]) == plain([], [2, 4])


def test_the_queue_keeps_its_order_when_it_spills():
    draw, queue = random.Random(1), SpillingQueue(limit=50)
    items = [(draw.randrange(300), i) for i in range(2000)]
    for item in items:
        queue.push(item)
    assert queue.runs > 10
    assert [item for key in range(300) for item in queue.take((key,))] == sorted(items)
    assert not queue.items and not queue.heads
