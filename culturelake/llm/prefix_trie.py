"""A trie of conversations that begin alike, to find turns worth encoding once.

Conversations are indexed in shards of neighbouring ids.  A shard's index is vertical: each
(position, turn) has a bitmap of the conversations that have this turn there.  A depth-first
walk intersects a node's bitmap with the postings of the next position; each non-empty
intersection is a child, and its bits count and name the conversations below it.

Nodes of different shards are the same if their turns are, which a hash of the path tells.
Spark adds up counts per path; what needs the tree's shape (sums over subtrees) is added up
inside each shard from the nodes that the shard owns, then over shards.  No step sees more
than one shard's turns, or holds the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from culturelake.llm.storage import materialize

#: A shard spans 2 to this power conversation ids, and so has that many bits in a bitmap at most.
SHARD_BITS = 12

_LOCAL = "shard long, place long, size long, parent_place long, path binary, depth long, n_convs long, conv_id long, n_bytes long, inner boolean, ends array<long>"
_SUMS = "path binary, parent_conv_id long, n_children long, n_leaves long, saved_tokens long"


class Trie(NamedTuple):
    """Nodes and the conversations that end at them, in parts of one shard each (``ends``: conv_ids ascending)."""

    nodes: DataFrame
    ends: DataFrame


def turn_keys(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Each turn's order, a hash that tells it from other turns, and the bytes of its text."""
    who, said = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    key = F.unhex(F.md5(F.concat(F.char_length(who).cast("string"), F.lit(":"), who, said)))
    return turns.select(F.col(conversation).cast("long").alias("conv_id"), F.col(turn).cast("long").alias("turn"), key.alias("key"), F.octet_length(said).cast("long").alias("n_bytes"))


def walk_shard(conversations: dict[int, list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """All nodes of one shard in depth-first order: place, parent's place, path hash, depth, bitmap count, smallest conversation, text bytes, has children, ends."""
    ids = sorted(conversations)
    postings: dict[tuple[int, bytes], int] = {}
    for bit, conversation in enumerate(ids):
        for position, (key, _) in enumerate(conversations[conversation]):
            postings[position, key] = postings.get((position, key), 0) | 1 << bit
    lengths: dict[int, int] = {}
    for bit, conversation in enumerate(ids):
        lengths[len(conversations[conversation])] = lengths.get(len(conversations[conversation]), 0) | 1 << bit
    waiting, place = [((1 << len(ids)) - 1, 0, -1, b"", 0)], 0
    while waiting:
        members, depth, parent, path, n_bytes = waiting.pop()
        lowest = ids[(members & -members).bit_length() - 1]
        ending = members & lengths.get(depth, 0)
        left, ends = members ^ ending, []
        while ending:
            ends.append(ids[(ending & -ending).bit_length() - 1])
            ending &= ending - 1
        yield place, parent, path, depth, members.bit_count(), lowest, n_bytes, left > 0, ends
        while left:
            key, size = conversations[ids[(left & -left).bit_length() - 1]][depth]
            child = members & postings[depth, key]
            waiting.append((child, depth + 1, place, hashlib.blake2b(path + key, digest_size=16).digest(), size))
            left &= ~child
        place += 1


def _shard_nodes(shard: pa.Table) -> pa.Table:
    """The nodes of a shard, each with the number of nodes in its subtree."""
    conversations: dict[int, list[tuple[bytes, int]]] = {}
    rows = zip(*(shard[c].to_pylist() for c in ("conv_id", "turn", "key", "n_bytes")))
    for conversation, _, key, n_bytes in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or b"")):
        turns = conversations.setdefault(conversation, [])
        if key is not None:
            turns.append((key, n_bytes))
    place, parent, path, depth, count, lowest, n_bytes, inner, ends = map(list, zip(*walk_shard(conversations)))
    size = [1] * len(place)
    for at in range(len(place) - 1, 0, -1):  # parents stand before their children
        size[parent[at]] += size[at]
    number = shard["shard"][0].as_py()
    return pa.table(
        [[number] * len(place), place, size, parent, path, depth, count, lowest, n_bytes, inner, pa.array(ends, pa.list_(pa.int64()))],
        names=["shard", "place", "size", "parent_place", "path", "depth", "n_convs", "conv_id", "n_bytes", "inner", "ends"],
    )


def _shard_sums(shard: pa.Table) -> pa.Table:
    """Each node's sums over the nodes below it that this shard owns."""
    shard = shard.sort_by("place")
    place, size, parent, owned, leaf, saved = (shard[c].to_numpy() for c in ("place", "size", "parent_place", "owned", "leaf", "saved"))
    sums = []
    for values in (leaf * owned, saved * owned):
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        sums.append(total[place + size] - total[place])
    children = np.bincount(parent[1:], owned[1:], len(place)).astype(np.int64)
    above = pa.array(np.where(parent >= 0, shard["node_conv_id"].to_numpy()[np.maximum(parent, 0)], 0), mask=parent < 0)
    return pa.table([shard["path"], above, pa.array(children), *map(pa.array, sums)], names=["path", "parent_conv_id", "n_children", "n_leaves", "saved_tokens"])


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> Trie:
    """The trie of all conversations' turns (role and text).

    ``conversations`` names conversations that may have no turns; they end at the root.  Null
    roles and texts are empty; turns without a number come first; turns that share a number are
    ordered by their hash.  Turns without a conversation are left out.  Without conversations
    there are no nodes.

    ``nodes`` has one row per distinct sequence of first turns: ``path`` (its id), ``conv_id``
    (the smallest conversation that begins so), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` and ``saved_tokens``, the text bytes that the subtree's
    conversations needn't repeat.  ``ends`` has the conversations that end at a node.
    """
    keys = turn_keys(turns, conversation, turn, role, text)
    if conversations is not None:
        named = conversations.select(F.col(conversation).cast("long").alias("conv_id")).distinct()
        keys = keys.unionByName(named, allowMissingColumns=True)
    shards = keys.where("conv_id is not null").withColumn("shard", F.shiftright("conv_id", SHARD_BITS))
    local = materialize(shards.groupBy("shard").applyInArrow(_shard_nodes, _LOCAL), "trie_shards")
    merged = local.groupBy("path").agg(
        F.first("depth").alias("depth"),
        F.sum("n_convs").alias("n_convs"),
        F.min("conv_id").alias("conv_id"),
        F.min("shard").alias("owner"),
        F.max("inner").alias("inner"),
        F.first("n_bytes").alias("n_bytes"),
    )
    nodes = materialize(merged, "trie_nodes")
    own = nodes.select("path", "owner", F.col("conv_id").alias("node_conv_id"), (~F.col("inner")).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"))
    placed = local.select("shard", "place", "size", "parent_place", "path").join(own, "path").withColumn("owned", (F.col("owner") == F.col("shard")).cast("long")).drop("owner")
    sums = placed.groupBy("shard").applyInArrow(_shard_sums, _SUMS).groupBy("path").agg(
        F.first("parent_conv_id").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    )
    whole = nodes.join(sums, "path").select("path", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    return Trie(whole, local.where(F.size("ends") > 0).select("path", "shard", "ends"))


def digest_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ending conversations, ascending and joined by commas; parts are read in order, one at a time."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, state = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column("path").to_pylist(), batch.column("ends").to_pylist()):
                if key != path:
                    done += [(path, state.hexdigest())] if state else []
                    path, state = key, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(",".join(map(str, ids)).encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["path", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([state.hexdigest()])], names=["path", "ends_sha256"])

    return ends.repartition("path").sortWithinPartitions("path", "shard").select("path", "ends").mapInArrow(run, "path binary, ends_sha256 string")


def summarize_trie(trie: Trie) -> DataFrame:
    """One row per node, with a digest of the conversations that end there."""
    nothing = hashlib.sha256().hexdigest()
    return trie.nodes.join(digest_ends(trie.ends), "path", "left").drop("path").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(nothing)))
