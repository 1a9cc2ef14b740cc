"""Broadcast only what is proven small.

``bounded`` checks a side's row count against a limit with a LIMIT + COUNT
job, which reads at most ``limit + 1`` rows per partition.  Sides over the
limit are left to a shuffle join, which scales with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold.  Rows here are narrow (ids, bounds, tiles:
# under 100 bytes), so this stays far below executor memory.
DEFAULT_BROADCAST_ROWS = 1_000_000
# Bytes a broadcast side may hold when its rows carry arrays.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    return df.limit(limit + 1).count() <= limit


def bounded(df: DataFrame, limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``limit`` rows, else ``df`` as is."""
    return F.broadcast(df) if row_count_at_most(df, limit) else df


def bounded_bytes(df: DataFrame, row_bytes, limit: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when the estimated size (sum of ``row_bytes``) fits ``limit``.

    For sides whose rows carry arrays, where a row count says little.  The
    sum is one aggregation over ``df``; use it on materialized inputs.
    """
    total = df.agg(F.sum(row_bytes).alias("b")).first()["b"] or 0
    return F.broadcast(df) if total <= limit else df


def cpu_partitions(spark) -> int:
    """Partitions for a CPU-heavy stage: at least one per core.

    Adaptive execution merges small shuffle partitions by bytes, which would
    put a small but costly input (distinct locations, whole series) into one
    task; an explicit count keeps every core busy.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many leading underscores as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
