"""Vectors with nearly the same direction, and the groups they form.

Unit vectors are rotated and split into blocks of few dimensions.  Two close
vectors must be close in at least one block, where their squared distance is
at most the block's share of what is allowed in all.  Each block is joined by
range along its first coordinate, and pairs within the block's share are
checked in full.  A pair found in several blocks counts in the first.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcast.executors import ship_by_value
from cellcast.llm.components import components
from cellcast.operators.sizing import bounded
from cellcast.session import materialize

ship_by_value(__name__)

#: Vectors on either side of one comparison, and those on either side of one product of matrices within it.
CHUNK_ROWS = 32_768
TILE_ROWS = 1_024


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation, which spreads distances evenly over the dimensions."""
    q, r = np.linalg.qr(np.random.default_rng(7).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def unit_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as a matrix of rotated unit rows."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(flat), -1)
    x /= np.maximum(x.max(axis=1, keepdims=True), -x.min(axis=1, keepdims=True))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return x @ rotation(x.shape[1])


def block_edges(size: int, blocks: int) -> np.ndarray:
    """Where the blocks of vectors with ``size`` numbers begin, and the end of the last."""
    return np.linspace(0, size, min(blocks, size) + 1).astype(int)


def find_links(x: np.ndarray, left: np.ndarray, right: np.ndarray, block: int, edges: np.ndarray, cosine: float):
    """Pairs of a row in ``left`` and one in ``right`` that are close and found first in ``block``, some at a time.

    The rows of ``x`` are sorted by the block's first coordinate, ``left`` and ``right`` ascend.  If they are the
    same, each pair comes once.
    """
    share = (2 - 2 * cosine + 1e-9) * np.diff(edges) / edges[-1]
    own, first = slice(edges[block], edges[block + 1]), x[:, edges[block]]
    reach, same = np.sqrt(share[block]) + 1e-9, np.array_equal(left, right)
    # One product in single precision gives a.b - a.a/2 - b.b/2, which is minus half of the squared distance.
    a, b = x[left, own], x[right, own]
    ones = np.ones((len(x), 1))
    a = np.hstack([a, ones[:len(a)], -(a ** 2).sum(axis=1, keepdims=True) / 2]).astype(np.float32)
    b = np.hstack([b, -(b ** 2).sum(axis=1, keepdims=True) / 2, ones[:len(b)]]).astype(np.float32)
    least = np.float32(-share[block] / 2 - (a.shape[1] + 4) * np.finfo(np.float32).eps)
    for at in range(0, len(left), TILE_ROWS):
        rows = left[at:at + TILE_ROWS]
        start, end = np.searchsorted(first[right], [first[rows[0]] - reach, first[rows[-1]] + reach])
        for to in range(at if same else start, end, TILE_ROWS):
            until = min(to + TILE_ROWS, end)
            near = np.flatnonzero(a[at:at + TILE_ROWS] @ b[to:until].T >= least)
            for cut in range(0, len(near), 1 << 16):
                i, j = np.divmod(near[cut:cut + (1 << 16)], until - to)
                i, j = rows[i], right[to + j]
                if same:
                    i, j = i[i < j], j[i < j]
                one, other = x[i], x[j]
                close = np.einsum("ij,ij->i", one, other) >= cosine
                parts = np.add.reduceat((one[close] - other[close]) ** 2, edges[:-1], axis=1) <= share
                found = parts[:, block] & ~parts[:, :block].any(axis=1)
                yield i[close][found], j[close][found]


def _compare(blocks: int, cosine: float) -> Callable[[pa.Table], pa.Table]:
    def run(rows: pa.Table) -> pa.Table:
        x, block = unit_rows(rows["vector"]), rows["block"][0].as_py()
        edges = block_edges(x.shape[1], blocks)
        order = np.argsort(x[:, edges[block]])
        x = x[order]
        kinds, ids, weight, side = (rows[c].to_numpy()[order] for c in ("kind", "vec_id", "copies", "side"))
        # Side 0 stands on the left, 1 on the right, 2 on both.
        left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
        links, group = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        joined = []
        for a, b in find_links(x, left, right, block, edges, cosine):
            np.add.at(links, a, weight[b])
            np.add.at(links, b, weight[a])
            # Of the links, those that connect two groups are enough: one from each group to a smaller one.
            while (apart := group[a] != group[b]).any():
                a, b = a[apart], b[apart]
                high, one = np.unique(np.maximum(group[a], group[b]), return_index=True)
                joined.append(np.stack([ids[a[one]], ids[b[one]]]))
                into = np.arange(len(ids))
                into[high] = np.minimum(group[a[one]], group[b[one]])
                while (further := into[into] != into).any():
                    into[further] = into[into[further]]
                group = into[group]
        some = np.flatnonzero(links)
        a, b = np.hstack([np.empty((2, 0), dtype=np.int64), *joined])
        none = pa.nulls(len(a), pa.int64())
        return pa.table({
            "kind": pa.concat_arrays([pa.array(kinds[some]), none]),
            "n": pa.concat_arrays([pa.array(links[some]), none]),
            "a": pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(a)]),
            "b": pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(b)])})
    return run


def similar_vectors(rows: DataFrame, cosine: float = 0.95, blocks: int = 4) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    ``rows`` has an integer ``vec_id`` and ``vector``, an array of numbers.
    ``n_links`` counts other rows whose cosine is at least ``cosine``;
    ``component_id`` is the smallest ``vec_id`` reachable over such links, and
    only its row is ``kept``.  Vectors that are null, zero or hold null or
    non-finite numbers are linked with nothing; others only with vectors of their
    own length.  Repeated rows are links of each other.
    """
    rows = rows.select(F.col("vec_id").cast("long"), "vector")
    # NaN counts as the greatest number; an array without numbers has no greatest.
    least, most = F.array_min("vector"), F.array_max("vector")
    fine = (F.col("vec_id").isNotNull() & F.coalesce(
        (least > -float("inf")) & (most < float("inf")) & ((least != 0) | (most != 0)), F.lit(False))
        & F.forall("vector", lambda x: x.isNotNull()))
    # Equal vectors are compared once.
    known = rows.where(fine).select("vec_id", "vector", F.xxhash64("vector").alias("kind"))
    single = materialize(known.groupBy("kind").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    found = materialize(_placed(single, blocks, cosine).groupBy("size", "block", "slab", "i", "j").applyInArrow(
        _compare(blocks, cosine), "kind long, n long, a long, b long"))
    counts = found.where("kind is not null").groupBy("kind").agg(F.sum("n").alias("n"))
    counts = single.where("copies > 1").select("kind", (F.col("copies") - 1).alias("n")).unionByName(counts)
    counts = materialize(counts.groupBy("kind").agg(F.sum("n").alias("n")))
    kinds = rows.select("vec_id", F.when(fine, F.xxhash64("vector")).alias("_kind"))
    counted = kinds.join(bounded(counts), kinds["_kind"] == counts["kind"], "left")
    repeated = single.where("copies > 1").select("kind", F.col("vec_id").alias("a"))
    copies = kinds.join(bounded(repeated), kinds["_kind"] == repeated["kind"]).select("a", F.col("vec_id").alias("b"))
    groups = components(found.where("a is not null").select("a", "b").unionByName(copies))
    component = F.coalesce("component_id", "vec_id")
    return counted.join(bounded(groups), counted["vec_id"] == groups["id"], "left").select(
        "vec_id", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))


def _placed(single: DataFrame, blocks: int, cosine: float) -> DataFrame:
    """Each vector in every comparison that it takes part in.

    Vectors close in a block lie in the same or in neighbouring slabs of its
    first coordinate.  A slab is cut into chunks, and chunks meet in pairs.
    """
    def run(batches):
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                edges = block_edges(size, blocks)
                wide = np.sqrt((2 - 2 * cosine + 1e-9) * np.diff(edges) / edges[-1]) + 1e-9
                slabs = np.floor(unit_rows(part.column("vector"))[:, edges[:-1]] / wide).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(slabs), type=pa.list_(pa.int32()))],
                                                 names=[*part.schema.names, "slabs"])
    kind = single.schema["vector"].dataType.simpleString()
    slabbed = single.withColumn("size", F.size("vector")).mapInArrow(
        run, f"kind long, vec_id long, copies long, vector {kind}, size int, slabs array<int>")
    slabbed = materialize(slabbed).select("*", F.posexplode("slabs").alias("block", "slab")).drop("slabs")
    # A unit vector's coordinate lies between -1 and 1, so there are few slabs for each length.
    counts = slabbed.groupBy("size", "block", "slab").agg(F.ceil(F.count("*") / CHUNK_ROWS).cast("int").alias("chunks"))
    by_slab = Window.partitionBy("size", "block").orderBy("slab")

    def chunks(shift: int):
        return F.coalesce(F.sum("chunks").over(by_slab.rangeBetween(shift, shift)), F.lit(0)).cast("int")
    counts = materialize(counts.select("size", "block", "slab", "chunks", chunks(-1).alias("lower"), chunks(1).alias("upper")))

    def numbers(n):
        return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))

    def cell(slab, i, j, side):
        return F.struct(slab.alias("slab"), i.cast("int").alias("i"), j.cast("int").alias("j"), side.cast("int").alias("side"))
    own, slab = F.col("chunk"), F.col("slab")
    chunked = slabbed.join(bounded(counts), ["size", "block", "slab"]).withColumn(
        "chunk", F.pmod(F.xxhash64("kind", "block"), "chunks").cast("int"))
    # What a chunk is compared with is worked out once for the chunk, not for each of its vectors.
    within = F.transform(numbers(F.col("chunks")), lambda k: cell(
        slab, F.least(own, k), F.greatest(own, k), F.when(own == k, 2).otherwise((own > k).cast("int"))))
    # Comparisons with the next lower slab are told apart by negative numbers.
    below = F.transform(numbers(F.col("lower")), lambda k: cell(slab, -1 - own, k, F.lit(0)))
    above = F.transform(numbers(F.col("upper")), lambda k: cell(slab + 1, -1 - k, own, F.lit(1)))
    place = ["size", "block", "slab", "chunk"]
    cells = counts.withColumn("chunk", F.explode(numbers(F.col("chunks")))).select(
        *place, F.explode(F.concat(within, below, above)).alias("c"))
    return chunked.join(bounded(cells), place).select("kind", "vec_id", "copies", "vector", "size", "block", "c.*")
