import hashlib
import random

import pytest

from carewright.llm import prefix_trie


def brute(conversations):
    """Nodes of the trie over ``{id: [(role, text), ...]}``, one prefix at a time."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = {}
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        out[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None,
            len(convs),
            sum(len(m) == len(node) + 1 for m in below),
            sum(not any(len(x) == len(m) + 1 and x[:-1] == m for x in members) for m in below),
            sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        )
    return out


def nodes(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, key int").repartition(3)
    found = prefix_trie.with_end_digests(prefix_trie.prefix_trie(turns)).collect()
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in found}, len(found)


@pytest.mark.parametrize("shard", [1, 7, 1024])
def test_against_every_prefix(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD", shard)
    rng = random.Random(5)
    # Made-up turns from a small set, so that many conversations begin alike or are equal.
    said = [("user", "hé"), ("user", "hi"), ("assistant", "hi"), ("assistant", ""), ("", "long " * 30)]
    conversations = {rng.randrange(10**12): [rng.choice(said) for _ in range(rng.randrange(7))] for _ in range(90)}
    conversations[5], conversations[2], conversations[3] = [said[0]] * 60, [said[0]] * 60, []
    rows = [(c, i, r or None, t or None, 0) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rows += [(c, None, None, None, 0) for c in conversations] + [(None, 1, "user", "hi", 0)]
    rng.shuffle(rows)
    found, count = nodes(spark, rows)
    expected = brute(conversations)
    assert count == len(expected)
    assert found == expected


def test_no_rows(spark):
    assert nodes(spark, []) == ({}, 0)
