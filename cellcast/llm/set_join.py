"""Texts whose sets of word shingles are nearly equal, and the groups they form.

Exact copies are put together first.  Each other set is laid out in hash
order and cut into more blocks than the elements in which two similar sets
can differ, so similar sets agree on some whole block.  An index lists
the texts by block position and content; where the content differs, the whole
block is skipped.  In each list the smallest text is compared with the others.
Texts similar to it are in its group, and their answers follow from its own:
only texts that it didn't settle are compared further.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.executors import ship_by_value
from cellcast.llm.components import components
from cellcast.llm.words import SPACED, find_words, mix, shingles, text_slices
from cellcast.operators.sizing import bounded
from cellcast.session import materialize

ship_by_value(__name__)

#: Elements of all sets that are compared in one task at once.
TASK_ELEMENTS = 1_000_000


def word_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; all its words if there are fewer than ``width``."""
    if not len(words):
        return words
    return np.unique(shingles(words, min(width, len(words))))


def size_steps(upto: int) -> np.ndarray:
    """First sizes of classes, so wide that similar sets are in the same or in neighbouring ones."""
    steps = [1]
    while steps[-1] < upto:
        steps.append(max(steps[-1] + 1, steps[-1] * 3 // 2))
    return np.array(steps)


SIZE_STEPS = size_steps(1 << 40)


def most_changes(largest: int, percent: int) -> int:
    """Elements in which similar sets of at most ``largest`` elements can differ."""
    return int(2 * largest * Fraction(100 - percent, 100 + percent))


def block_keys(elements: np.ndarray, percent: int) -> np.ndarray:
    """Index keys of a set: class, block position and block content in one hash.

    Every set is listed in its own size class, and in the next larger one if
    that may hold similar sets.  ``percent`` is 75 or more.  There are somewhat
    more blocks than changes, so that sets can do without their empty blocks:
    a set with more filled blocks than changes shares one of them with every
    similar set.  The rare others list their empty blocks as well.
    """
    steps = SIZE_STEPS
    own = int(np.searchsorted(steps, len(elements), side="right")) - 1
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(elements ^ np.uint64(0x5851F42D4C957F2D)))])
    keys = []
    for kind in (own, own + 1) if 100 * len(elements) >= percent * steps[own + 1] else (own,):
        changes = most_changes(int(steps[kind + 1]) - 1, percent)
        blocks = changes + changes // 5 + 4
        edges = (np.arange(1, blocks) * ((1 << 64) / blocks)).astype(np.uint64)
        at = np.concatenate([[0], np.searchsorted(elements, edges), [len(elements)]])
        place = np.arange(blocks, dtype=np.uint64) + np.uint64(kind << 40)
        listed = mix((total[at[1:]] - total[at[:-1]]) ^ mix(place))
        filled = at[1:] > at[:-1]
        keys.append(listed[filled] if filled.sum() > changes else listed)
    return np.concatenate(keys).view(np.int64)


def _sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    for _, _, data, offsets in text_slices(column):
        words = find_words(data, offsets, SPACED)
        cuts = np.searchsorted(words.row, np.arange(len(offsets)))
        for a, b in zip(cuts, cuts[1:]):
            yield word_set(words.hash[a:b], width)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Per row: set size ``n`` and two sums that identify the set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), *[int(mix(s ^ np.uint64(k)).sum(dtype=np.uint64).view(np.int64)) for k in (1, 2)])
                     for s in _sets(batch.column(1), width)]
            columns = np.array(found, dtype=np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(np.ascontiguousarray(c)) for c in columns]],
                                             names=["doc_id", "n", "sum1", "sum2"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n long, sum1 long, sum2 long")


def index_keys(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """A row of ``doc_id`` and ``key`` for every list of the index that a text is in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                keys = [block_keys(s, percent) if len(s) else np.zeros(0, dtype=np.int64) for s in _sets(part.column(1), width)]
                ids = np.repeat(part.column(0).to_numpy(), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(keys))], names=["doc_id", "key"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, key long")


def settle_group(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect what is similar among ``sets``; the first set is compared first.

    Sets in one group are never compared with each other again.
    """
    sizes = np.array([len(s) for s in sets])
    offsets = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    values, at = np.unique(np.concatenate(sets), return_inverse=True)
    group = np.arange(len(sets))
    marked = np.zeros(len(values), dtype=np.int32)
    links = []
    for i in range(len(sets)):
        # Later sets were or will be compared with all others themselves, unless the first settled them.
        if i and group[i] == group[0]:
            continue
        own = at[offsets[i]:offsets[i] + sizes[i]]
        marked[own] = 1
        shared = np.add.reduceat(marked[at], offsets)
        marked[own] = 0
        similar = 100 * shared >= percent * (sizes + sizes[i] - shared)
        for other in np.unique(group[similar]):
            if other != group[i]:
                links.append((int(ids[i]), int(ids[np.flatnonzero(similar & (group == other))[0]])))
                group[group == other] = group[i]
    return links


def similar_texts(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``docs`` has an integer ``doc_id`` and ``text``.  Two texts are linked when
    their sets of ``width``-word shingles, with A-Z in lower case, have at least
    ``percent`` % of their union in common.  ``component_id`` is the smallest
    id reachable by links.  A text of fewer words is one shingle; a null or
    blank text has none and is linked with nothing.  Repeated rows each get a
    row; rows that share an id form one node.  A null id gets a null component.
    """
    found = materialize(sketches(docs, width))
    known = found.where("n > 0 and doc_id is not null")
    # Exact copies count once from here on: the smallest id stands for all.
    copies = materialize(known.groupBy("n", "sum1", "sum2").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last"))
    same = ["n", "sum1", "sum2"]
    copied = materialize(known.select("doc_id", *same).join(bounded(copies), same).where("doc_id > first")
                         .select("doc_id", "first"))
    single = docs.select("doc_id", "text").where("doc_id is not null and text is not null").join(
        bounded(copied.select("doc_id").distinct()), "doc_id", "left_anti")
    listed = index_keys(single, width, percent)
    # Joined back rather than by a window, so that a list with a third of all texts can be split.
    # The index is made twice, one after the other, so that disks hold it once.
    shared = materialize(listed.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                         .where("first < last").drop("last"))
    pairs = materialize(listed.join(shared, "key").where("doc_id > first").select("first", "doc_id").distinct())
    links = _settle(docs, known.groupBy("doc_id").agg(F.max("n").alias("n")), pairs, width, percent)
    groups = components(links.unionByName(copied.select(F.col("first").alias("a"), F.col("doc_id").alias("b"))))
    return found.join(bounded(groups), found["doc_id"] == groups["id"], "left").select(
        found["doc_id"], F.col("n").alias("n_shingles"), F.coalesce("component_id", found["doc_id"]).alias("component_id"))


def _settle(docs: DataFrame, sizes: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) among the texts listed with the same first text.  ``sizes`` has each set's ``n``."""
    members = pairs.unionByName(pairs.select("first", F.col("first").alias("doc_id")).distinct())
    needed = members.select("doc_id").distinct()
    # Texts are sent rather than their sets: hashes take twice the room and can't be compressed.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null").join(
        bounded(needed), "doc_id", "left_semi")
    sized = members.join(sizes, "doc_id")
    # A large group is cut into chunks, and every two chunks meet in one task, with the first text in all.
    totals = sized.groupBy("first").agg(F.sum("n").alias("total"))
    chunks = F.ceil(F.col("total") * 2 / TASK_ELEMENTS).cast("int")
    chunk = F.when(F.col("doc_id") == F.col("first"), F.lit(-1)).otherwise(
        F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int"))
    placed = members.join(totals.select("first", chunks.alias("chunks")), "first").withColumn("chunk", chunk)
    others = F.sequence(F.lit(0), F.col("chunks") - 1)
    cells = F.when(F.col("chunk") < 0, F.flatten(F.transform(others, lambda i: F.transform(
        F.sequence(i, F.col("chunks") - 1), lambda j: F.struct(i.alias("i"), j.alias("j")))))).otherwise(
        F.transform(others, lambda i: F.struct(F.least(i, F.col("chunk")).alias("i"), F.greatest(i, F.col("chunk")).alias("j"))))
    placed = placed.select("first", "doc_id", F.explode(cells).alias("cell")).join(texts, "doc_id")

    def run(rows: pa.Table) -> pa.Table:
        ids = rows["doc_id"].to_numpy()
        sets = [s for part in rows["text"].chunks for s in _sets(part, width)]
        order = [i for i in np.lexsort((ids, ids != rows["first"].to_numpy())) if len(sets[i])]
        found = np.array(settle_group(ids[order], [sets[i] for i in order], percent), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": np.ascontiguousarray(found[:, 0]), "b": np.ascontiguousarray(found[:, 1])})
    return placed.select("first", "cell.i", "cell.j", "doc_id", "text").groupBy("first", "i", "j").applyInArrow(
        run, "a long, b long")
