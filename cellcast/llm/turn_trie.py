"""The prefix tree of conversations: what they share turn by turn, and what a prompt cache saves.

Each conversation is a path of turn digests.  Sorted by path, the conversations
below a node stand side by side, so a node that lies within one sorted shard is
finished there.  Only prefixes of the splitters, the first paths of all shards,
can reach over several shards.  The tree of these paths is the skeleton: it is
small and known to every task, and its nodes add up what the shards found.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.executors import ship_by_value
from cellcast.llm.mixing import count_words
from cellcast.session import materialize

ship_by_value(__name__)

#: Bytes of a turn's digest.
DIGEST = 16

_COLUMNS = {"skeleton": "long", "above": "long", "conv_id": "long", "depth": "long", "parent_conv_id": "long", "words": "long",
            "n_convs": "long", "n_children": "long", "n_leaves": "long", "saved_tokens": "long", "shard": "int", "ends": "array<long>"}
_FIGURES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


class Trie(NamedTuple):
    """Tables of a prefix tree.  A node is named by its smallest member ``conv_id`` and its ``depth``."""

    nodes: DataFrame
    """One row for each node with its figures."""
    endings: DataFrame
    """Conversations that end at a node, ``ends``, in ascending order; more rows than one are ordered by ``shard``."""


class Splitter(NamedTuple):
    """A shard's first path, and for each of its prefixes the first splitter that starts with it."""

    path: np.ndarray
    owner: np.ndarray


def shared_turns(one: np.ndarray, two: np.ndarray) -> int:
    """How many first turns two paths have in common."""
    size = min(len(one), len(two))
    other = np.flatnonzero((one[:size] != two[:size]).any(axis=1))
    return int(other[0]) if len(other) else size


def _turns(path: bytes) -> np.ndarray:
    return np.frombuffer(path, dtype=np.uint64).reshape(-1, DIGEST // 8)


def skeleton(paths: dict[int, bytes]) -> dict[int, Splitter]:
    """The tree of all splitters, from the first path of each shard."""
    found: dict[int, Splitter] = {}
    last = None
    for shard in sorted(paths):
        path = _turns(paths[shard])
        owner = np.full(len(path) + 1, shard, dtype=np.int64)
        if last is not None:
            shared = shared_turns(last.path, path) + 1
            owner[:shared] = last.owner[:shared]
        last = found[shard] = Splitter(path, owner)
    return found


def add_up(values: np.ndarray, depth: np.ndarray, parent: np.ndarray, counted: np.ndarray, combine=np.add) -> None:
    """Combine each node's value into its parent's, the deepest first; only ``counted`` nodes pass theirs on."""
    order = np.argsort(depth, kind="stable")
    edges = np.searchsorted(depth[order], np.arange(1, depth.max(initial=0) + 2))
    for low, high in zip(edges[-2::-1], edges[:0:-1]):
        level = order[low:high]
        level = level[counted[level]]
        combine.at(values, parent[level], values[level])


def shard_nodes(rows: pa.Table, splitters: dict[int, Splitter]) -> pa.RecordBatch:
    """All nodes of a sorted shard; those of the skeleton with ``skeleton`` set and what this shard adds to them."""
    path, ids = rows["path"].combine_chunks(), rows["conv_id"].to_numpy()
    shard = rows["shard"][0].as_py()
    turns = _turns(b"".join(path.to_pylist()))
    length = np.array([len(p) for p in path.to_pylist()]) // DIGEST
    ends = np.cumsum(length)
    row = np.repeat(np.arange(len(ids)), length)
    place = np.arange(len(turns)) - (ends - length)[row]
    # Turns that a path shares with the one before it make no new nodes.
    before = (row > 0) & (place < length[row - 1])
    at = np.flatnonzero(before)
    before[at] = (turns[at] == turns[(ends - length)[row[at] - 1] + place[at]]).all(axis=1)
    shared = length.copy()
    np.minimum.at(shared, row[~before], place[~before])
    new = np.flatnonzero(place >= shared[row])
    depth = np.concatenate([[0], place[new] + 1])
    words = np.concatenate([[0], rows["words"].combine_chunks().flatten().to_numpy()[new]])
    # Nodes stand in depth-first order, so a parent is the last node before with one turn less.
    number, count = np.arange(len(depth)), len(depth)
    order = np.argsort(depth, kind="stable")
    parent = order[np.searchsorted((depth * count + number)[order], (depth - 1) * count + number) - 1]
    last = np.searchsorted(np.concatenate([[0], row[new]]), np.arange(len(ids)), side="right") - 1

    everywhere, below = np.ones(count, dtype=bool), depth > 0
    convs = np.bincount(last, minlength=count)
    least = np.full(count, np.iinfo(np.int64).max)
    np.minimum.at(least, last, ids)
    add_up(convs, depth, parent, everywhere)
    add_up(least, depth, parent, everywhere, np.minimum)

    name = np.full(count, -1, dtype=np.int64)
    own = splitters[shard]
    name[:len(own.owner)] = own.owner << 32 | np.arange(len(own.owner))
    later = [s for s in splitters if s > shard]
    if later:
        following = splitters[min(later)]
        reached, node = shared_turns(turns[ends[-1] - length[-1]:], following.path), last[-1]
        while depth[node] > 0:
            if depth[node] <= reached:
                name[node] = following.owner[depth[node]] << 32 | depth[node]
            node = parent[node]
    done = name < 0
    leaves = (done & (np.bincount(parent[below], minlength=count) == 0)).astype(np.int64)
    saved = np.where(done, (convs - 1) * words, 0)
    add_up(leaves, depth, parent, done)
    add_up(saved, depth, parent, done)
    children = np.bincount(parent[below & done], minlength=count)
    starts = np.searchsorted(last, np.arange(count + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(name, mask=done), pa.array(name[parent], mask=done[parent] | ~below), pa.array(least), pa.array(depth),
         pa.array(least[parent], mask=~done[parent] | ~below), *[pa.array(x.astype(np.int64)) for x in (words, convs, children, leaves, saved)],
         pa.array(np.full(count, shard, dtype=np.int32)), pa.ListArray.from_arrays(pa.array(starts), pa.array(ids))], names=list(_COLUMNS))


def join_skeleton(parts: pd.DataFrame) -> pd.DataFrame:
    """Figures of the skeleton's nodes from the sums over all shards, with ``skeleton`` as their name."""
    parts = parts.sort_values("skeleton", ignore_index=True)
    depth, words, convs = (parts[c].to_numpy() for c in ("depth", "words", "n_convs"))
    parent = np.searchsorted(parts["skeleton"], parts["above"].fillna(parts["skeleton"]).astype("int64"))
    below = depth > 0
    children = parts["n_children"].to_numpy() + np.bincount(parent[below], minlength=len(parts))
    leaves, saved = parts["n_leaves"].to_numpy() + (children == 0), parts["saved_tokens"].to_numpy() + (convs - 1) * words
    for values in (leaves, saved):
        add_up(values, depth, parent, below)
    above = pd.Series(parts["conv_id"].to_numpy()[parent], dtype="Int64").where(below)
    return parts.assign(parent_conv_id=above, n_children=children, n_leaves=leaves, saved_tokens=saved)[["skeleton", *_FIGURES]]


def conversation_trie(conversations: DataFrame) -> Trie:
    """The prefix tree of conversations, from the empty prefix (depth 0) on.

    ``conversations`` has a long ``conv_id`` and ``turns``, an array of ``role``
    and ``text``, of which a null counts as empty.  A null or empty array is a
    conversation that ends at the root; rows without an id are left out, and
    rows with one id count each.  Every distinct sequence of first turns is a
    node with ``parent_conv_id`` (the parent's smallest member), ``n_convs``,
    ``n_children``, ``n_leaves`` below or at it, and ``saved_tokens``: the words
    that needn't be read again when each turn of its subtree is read once for
    all conversations that share it.
    """
    def text(turn, field: str):
        return F.coalesce(turn[field], F.lit(""))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    # The role's length keeps role and text apart.
    digests = F.transform(turns, lambda t: F.substring(F.sha2(F.concat_ws(
        ":", F.length(text(t, "role")).cast("string"), text(t, "role"), text(t, "text")), 256), 1, 2 * DIGEST))
    paths = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(digests, "")).alias("path"),
        F.transform(turns, lambda t: count_words(text(t, "text")).cast("long")).alias("words"))
    # Equal paths are sorted by id, which splits even a conversation that a third of all repeat.
    shards = materialize(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                         .withColumn("shard", F.spark_partition_id()))
    # One path for each shard.
    splitters = skeleton({r["shard"]: bytes(r["path"]) for r in shards.groupBy("shard").agg(F.min("path").alias("path")).collect()})
    known = conversations.sparkSession.sparkContext.broadcast(splitters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if found := [b for b in batches if b.num_rows]:
            yield shard_nodes(pa.Table.from_batches(found), known.value)
    found = materialize(shards.mapInArrow(run, ", ".join(f"{k} {v}" for k, v in _COLUMNS.items())))
    parts = found.where("skeleton is not null").groupBy("skeleton").agg(
        *[F.min(c).alias(c) for c in ("above", "conv_id", "depth", "words")],
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    types = ["skeleton", *_FIGURES]
    # As many rows as the splitters have turns, whatever the number of conversations.
    joined = conversations.sparkSession.createDataFrame(
        [tuple(None if pd.isna(x) else int(x) for x in r) for r in join_skeleton(parts.toPandas()).itertuples(index=False)],
        ", ".join(f"{c} long" for c in types))
    top = F.broadcast(joined.select(F.col("skeleton").alias("name"), F.col("conv_id").alias("least")))
    done = found.where("skeleton is null").join(top, F.col("above") == F.col("name"), "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "least"))
    ends = found.where("size(ends) > 0").join(top, F.col("skeleton") == F.col("name"), "left").select(
        F.coalesce("least", "conv_id").alias("conv_id"), "depth", "shard", "ends")
    return Trie(done.select(_FIGURES).unionByName(joined.select(_FIGURES)), ends)
