"""Mixing sources to target weights by balanced sampling.

Every text of a source gets the same expected number of copies, its source's
target divided by its size.  The whole part is taken for certain.  The
fraction is decided by the cube method: selection probabilities move along
directions that leave the expected words and texts unchanged until one text
after another is decided.  Groups of bounded size do so independently, each
leaving at most two texts open; these are grouped again until each source
has at most two, which are then settled by chance.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellcast.executors import ship_by_value
from cellcast.session import materialize

ship_by_value(__name__)

#: Texts whose selection one task balances at once.
GROUP_ROWS = 8192


def count_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Per source: ``source_size`` and ``target``, with null as a source of its own.

    Sources in code point order, null last, weigh ``weights`` in turn and split
    ``share`` times the total size.  No target exceeds ``most`` times its
    source's size; what is over goes to the other sources by weight.
    ``sizes`` has ``source`` and ``size``.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * most
    ranked = total.withColumn("weight", weight).withColumn("cap", cap)
    # In order of cap over weight, a source is capped if its share of what the
    # sources before it leave is over its cap.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    all_rows = Window.partitionBy()
    left = F.sum("source_size").over(all_rows) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = ranked.withColumn("level", left / F.sum("weight").over(after))
    level = level.withColumn("capped", F.col("level") * F.col("weight") >= F.col("cap"))
    free = F.min(F.when(~F.col("capped"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(all_rows)["level"]
    return level.select("source", "source_size",
                        F.when(F.col("capped"), F.col("cap")).otherwise(free * F.col("weight")).alias("target"))


def _chance(key: int) -> Callable[[], float]:
    return np.random.default_rng(key & 0x7FFFFFFFFFFFFFFF).random


def balance(p: np.ndarray, size: np.ndarray, chance: Callable[[], float]) -> np.ndarray:
    """Move probabilities to 0 or 1, keeping their sum and their sum of sizes.

    At most two stay in between.
    """
    p = p.astype(float).tolist()
    s = size.astype(float).tolist()
    open_: list[int] = []
    for i in range(len(p)):
        if not 0 < p[i] < 1:
            continue
        open_.append(i)
        if len(open_) < 3:
            continue
        a, b, c = open_
        # The only direction that changes neither the count nor the size.
        move = (s[c] - s[b], s[a] - s[c], s[b] - s[a])
        if not any(move):
            move = (1.0, -1.0, 0.0)
        up = min(((1 - p[k]) if m > 0 else p[k]) / abs(m) for k, m in zip(open_, move) if m)
        down = min((p[k] if m > 0 else (1 - p[k])) / abs(m) for k, m in zip(open_, move) if m)
        step = up if chance() * (up + down) < down else -down
        for k, m in zip(open_, move):
            value = p[k] + step * m
            p[k] = 0.0 if value < 1e-9 else 1.0 if value > 1 - 1e-9 else value
        open_ = [k for k in open_ if 0 < p[k] < 1]
    return np.array(p)


def settle(p: np.ndarray, size: np.ndarray, chance: Callable[[], float]) -> np.ndarray:
    """Decide the last open texts: keep the expected words as long as two are open."""
    p = p.astype(float).copy()
    left = np.flatnonzero((p > 0) & (p < 1))
    while len(left):
        if len(left) == 1:
            p[left] = float(chance() < p[left[0]])
            break
        a, b = left[:2]
        move = (1.0, -float(size[a]) / max(float(size[b]), 1.0))
        up = min(1 - p[a], p[b] / -move[1]) if move[1] else 1 - p[a]
        down = min(p[a], (1 - p[b]) / -move[1]) if move[1] else p[a]
        step = up if chance() * (up + down) < down else -down
        p[a], p[b] = p[a] + step * move[0], p[b] + step * move[1]
        p[np.abs(p) < 1e-9], p[np.abs(p - 1) < 1e-9] = 0.0, 1.0
        left = np.flatnonzero((p > 0) & (p < 1))
    return p


def _decide(last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["tie", "size", "p"], kind="stable", ignore_index=True)
        chance = _chance(int(rows["tie"].iloc[0]))
        p = balance(rows["p"].to_numpy(), rows["size"].to_numpy(), chance)
        return rows.assign(p=settle(p, rows["size"].to_numpy(), chance) if last else p)
    return group


def sample_copies(units: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Decide ``p`` of every unit as 0 or 1, balancing units and sizes within each stratum.

    ``units`` has ``id``, ``stratum`` (int), ``size``, ``p`` and ``tie``, a hash
    that fixes order and chance, so that reruns agree.
    """
    done = None
    while True:
        most = units.groupBy("stratum").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 0
        groups = -(-most // group_rows)
        last = groups <= 1
        part = F.lit(0) if last else F.pmod(F.xxhash64("tie", F.lit(groups)), F.lit(groups))
        decided = units.withColumn("part", part).groupBy("stratum", "part").applyInPandas(
            _decide(last), "id long, stratum int, size long, p double, tie long, part long").drop("part")
        decided = materialize(decided)
        open_ = (F.col("p") > 0) & (F.col("p") < 1)
        settled = decided.where(~open_)
        done = settled if done is None else done.unionByName(settled)
        if last:
            return done
        units = decided.where(open_)


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How many copies of every row of ``docs`` the mix takes.

    ``docs`` has ``doc_id``, ``source`` and ``size`` in words.  Returns these
    with ``source_size``, ``target`` and ``copies``, at most ``most`` rounded
    up.  Empty texts count as size 0 and are taken like others of their source;
    repeated rows are decided one by one; an empty table gives no rows.
    """
    docs = materialize(docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size")))
    targets = materialize(source_targets(docs, weights, share, most))
    targets = targets.withColumn("stratum", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = materialize(targets.withColumn("sure", F.floor(rate + 1e-9)).withColumn(
        "p", F.greatest(F.lit(0.0), rate - F.col("sure"))))
    # One row of units stands for one row of docs; equal rows are interchangeable.
    known = targets.select(F.col("source").alias("_source"), "stratum", "p")
    units = docs.join(known, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("doc_id").alias("id"), F.col("stratum").cast("int").alias("stratum"), "size", "p",
        F.xxhash64("doc_id", "size", "source").alias("tie"))
    decided = sample_copies(units)
    return decided.join(targets.drop("p"), "stratum").select(
        F.col("id").alias("doc_id"), "source", "size", "source_size", "target",
        (F.col("sure") + F.col("p")).cast("int").alias("copies"))


def take_copies(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """``docs`` with every row as often as the mix takes it; the columns stay the same.

    ``mixed`` is the result of ``mix_sources`` for these rows.  Rows that share
    id, source and size are told apart by a running number.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    left = docs.select(row.alias("row"), F.col("doc_id").alias("id"), F.col("source").alias("from"),
                       count_words(F.col("text")).alias("words"))
    left = left.withColumn("number", F.row_number().over(Window.partitionBy("id", "from", "words").orderBy(F.lit(0))))
    right = mixed.withColumn("place", F.row_number().over(Window.partitionBy("doc_id", "source", "size").orderBy("copies")))
    same = (F.col("id").eqNullSafe(F.col("doc_id")) & F.col("from").eqNullSafe(F.col("source"))
            & (F.col("words") == F.col("size")) & (F.col("number") == F.col("place")))
    taken = left.join(right.where("copies > 0"), same)
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
