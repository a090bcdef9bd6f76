"""The conversation trie against plain Python, on small made-up chat turns."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from ludex.llm import prefix_trie


def plain(convs):
    """Rows of the report for conv_id -> list of (role, text)."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in convs.items():
        ends[tuple(turns)].append(conv)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in members:
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), children[n], leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()) for n, m in members.items())


def report(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string, shard string")
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in prefix_trie.trie_report(turns).collect())


@pytest.fixture
def many_shards(spark):
    """Keeps Spark from joining the small shards of the tests."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_equals_plain_trie(spark, many_shards):
    rng = np.random.RandomState(2)
    convs = {i: [("user" if d % 2 else "bot", "éx" * int(x)) for d, x in enumerate(rng.randint(0, 3, rng.randint(0, 7)))]
             for i in range(300)}
    convs |= {i: [("user", "same")] * 9 for i in range(300, 500)}  # copies that fill several shards
    convs[999] = [("user", "same")] * 400
    rows = [(c, d, role or None, text or None, "", "") for c, turns in convs.items() for d, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None, "", "") for c in convs]
    rows.append((None, 1, "user", "no conversation", "", ""))
    assert report(spark, rows) == plain(convs)


def test_nothing(spark):
    assert report(spark, []) == []
    assert report(spark, [(7, None, None, None, "", "")]) == plain({7: []})


def test_turns_in_order(spark):
    rows = [(1, 2, "a", "last", "", ""), (1, None, "b", "first", "", ""), (1, 1, "b", "third", "", ""), (1, 1, "a", "second", "", "")]
    assert report(spark, rows) == plain({1: [("b", "first"), ("a", "second"), ("b", "third"), ("a", "last")]})
