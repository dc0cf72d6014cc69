"""The trie of conversations equals one built from plain tuples; all turns are made up."""

import hashlib
from collections import Counter

import numpy as np

from culturelake.llm.prefix_trie import build_trie, summarize_trie

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain_trie(conversations):
    """Nodes from every sequence of first turns."""
    nodes = {}
    for conversation, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conversation)
    children, leaves, saved = Counter(p[:-1] for p in nodes if p), Counter(), Counter()
    for path, members in nodes.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(members) - 1) * len(path[-1][1].encode()) if path else 0
    for path, members in nodes.items():
        ends = ",".join(str(m) for m in members if len(conversations[m]) == len(path))
        parent = nodes[path[:-1]][0] if path else None
        yield members[0], len(path), parent, len(members), children[path], leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()


def test_trie_equals_plain_tuples(spark):
    random = np.random.default_rng(6)
    conversations = {}
    for i in range(900):  # ids in several shards; a third of the conversations are the same
        turns = [("user", "hello é")] * 3 if i % 3 == 0 else [("user" if j % 2 else "", str(random.integers(3))) for j in range(random.integers(0, 9))]
        conversations[int(i * 37)] = turns
    conversations[5] = [("user", "more")] * 700
    rows = [(c, n if n else None, role or None, text, "x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "belongs to no conversation", "x")]
    turns = spark.createDataFrame([rows[i] for i in random.permutation(len(rows))], "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r[c] for c in COLUMNS) for r in summarize_trie(build_trie(turns, ids)).collect()]
    key = lambda row: (row[1], row[0], row)
    assert sorted(got, key=key) == sorted(plain_trie(conversations), key=key)
    assert summarize_trie(build_trie(turns.limit(0))).count() == 0


def test_repeated_turns_and_null_texts(spark):
    turns = spark.createDataFrame([(1, 0, "user", None), (2, 0, "user", ""), (2, 0, "user", "")], "conv_id long, turn long, role string, text string")
    nodes = {(r.depth, r.conv_id): r.n_convs for r in build_trie(turns).nodes.collect()}
    assert nodes == {(0, 1): 2, (1, 1): 2, (2, 2): 1}
