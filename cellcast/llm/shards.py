"""Contiguous shards of near-equal byte size.

Rows are put in one global order.  The bytes of each range partition are
summed, running totals of these sums give every row its global byte
position, and the order is cut at equal byte targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcast.session import materialize

#: Rows that are summed together, as a power of two.
BLOCK_BITS = 12


def byte_shards(rows: DataFrame, size: str, order: list[str], shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (place in the shard, from 0) to every row.

    Shards follow ``order`` (nulls first) and hold equal shares of the sum of
    column ``size`` to within one row.  Rows that tie in ``order`` fall in any
    order; repeated rows each count.  A null size counts as 0.  Any columns may
    be carried along; an empty table gives an empty result.
    """
    # The last key splits even a run of equal rows among partitions.
    keyed = materialize(rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
        F.coalesce(F.col(f"`{size}`"), F.lit(0)).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("tie")))
    keys = [F.col(f"row.`{c}`") for c in order] + [F.col("tie")]
    placed = materialize(keyed.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "row", "size", F.monotonically_increasing_id().alias("at")))
    # The id holds the partition in its upper bits and the place within it in the lower 33.
    part = F.shiftright("at", 33)
    block = F.shiftright("at", BLOCK_BITS)
    blocks = placed.groupBy(part.alias("part"), block.alias("block")).agg(
        F.sum("size").alias("bytes"), F.count("*").alias("n"))
    parts = blocks.groupBy("part").agg(F.sum("bytes").alias("part_bytes"), F.sum("n").alias("part_rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_bytes").over(before), F.lit(0)).alias("part_bytes"),
                         F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("part_rows"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.join(parts, "part").select(
        "block", (F.col("part_bytes") + F.coalesce(F.sum("bytes").over(within), F.lit(0))).alias("bytes_before"),
        (F.col("part_rows") + F.coalesce(F.sum("n").over(within), F.lit(0))).alias("rows_before"))
    total = placed.agg(F.sum("size")).first()[0] or 0
    running = Window.partitionBy("block").orderBy("at")
    # A row belongs to the shard in which its middle byte lies.
    middle = F.col("bytes_before") + F.sum("size").over(running) - F.col("size") / 2
    ranked = placed.withColumn("block", block).join(starts, "block").select(
        "row", "size",
        F.least(F.lit(shards - 1), F.floor(middle * shards / F.lit(max(total, 1)))).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(running) - 1).alias("place"))
    ranked = materialize(ranked)
    firsts = {r["shard"]: r["first"] for r in ranked.groupBy("shard").agg(F.min("place").alias("first")).collect()}
    first = F.coalesce(*[F.when(F.col("shard") == s, F.lit(at)) for s, at in firsts.items()], F.lit(0))
    return ranked.select("row.*", "shard", (F.col("place") - first).alias("slot"))
