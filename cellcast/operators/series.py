"""Period counts and dense daily series.

A series is kept as one row per key with its first day and an array of
daily values; its length is bounded by the calendar, not by the data, so
grouping a series into one row is safe at any scale.  ``explode_series``
turns it back into the long form ``(keys..., day, value)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcast.functions.timecols import period
from cellcast.session import materialize


def count_by_period(df: DataFrame, ts: str, unit: str = "day", keys: Sequence[str] = (),
                    name: str = "period", count_col: str | None = None, distinct_col: str | None = None,
                    as_double: bool = False, out: str = "count") -> DataFrame:
    """Rows per period of ``ts`` (and keys).

    ``count_col`` counts its non-null values, ``distinct_col`` its distinct
    values; otherwise rows are counted.  Periods without rows are absent.
    """
    if distinct_col:
        agg = F.count_distinct(distinct_col)
    elif count_col:
        agg = F.count(count_col)
    else:
        agg = F.count(F.lit(1))
    agg = agg.cast("double") if as_double else agg.cast("bigint")
    return (df.where(F.col(ts).isNotNull()).withColumn(name, period(ts, unit))
            .groupBy(*keys, name).agg(agg.alias(out)))


def to_series(counts: DataFrame, keys: Sequence[str], day: str = "day", value: str = "value",
              fill: float | None = 0.0, first=None, last=None) -> DataFrame:
    """Dense daily series per key: ``keys..., start, values ARRAY<DOUBLE>``.

    The calendar runs from ``first`` to ``last`` (by default the first and last
    day over the whole input), one entry per day; days without a row get
    ``fill`` (``None`` leaves them null).  Input order never matters.

    The counts are checkpointed first: the calendar span is a one-row summary
    taken before the series are built, and the counts' upstream (scans,
    joins) should run once.  The calendar is joined to the counts, then each
    key's values are collected in day order; a series has one value per day,
    so its size is bounded by the calendar whatever the data volume.
    """
    keys = list(keys)
    counts = materialize(counts.select(*keys, day, F.col(value).cast("double").alias(value)))
    if first is None or last is None:
        span = counts.agg(F.min(day).alias("a"), F.max(day).alias("b")).first()
        first = span["a"] if first is None else first
        last = span["b"] if last is None else last
    if first is None:
        types = dict(counts.dtypes)
        schema = ", ".join([f"{k} {types[k]}" for k in keys] + ["start date", "values array<double>"])
        return counts.sparkSession.createDataFrame([], schema)
    days = F.explode(F.sequence(F.lit(first), F.lit(last))).alias(day)
    calendar = (counts.select(*keys).distinct() if keys else counts.sparkSession.range(1)).select(*keys, days)
    dense = calendar.join(counts.where(F.col(day).between(F.lit(first), F.lit(last))), [*keys, day], "left")
    filled = F.coalesce(F.col(value), F.lit(fill).cast("double")).alias(value)
    entries = F.sort_array(F.collect_list(F.struct(F.col(day), filled))).alias("_s")
    return dense.groupBy(*keys).agg(entries).select(*keys, F.lit(first).alias("start"),
                                                    F.col("_s")[value].alias("values"))


def explode_series(series: DataFrame, keys: Sequence[str], day: str = "day", value: str = "value") -> DataFrame:
    """Long form of a series table: ``keys..., day, value``."""
    return (series.select(*keys, "start", F.posexplode("values").alias("_i", value))
            .select(*keys, F.date_add("start", F.col("_i")).alias(day), value))


def join_close_spans(spans: DataFrame, keys: Sequence[str], gap_minutes: int) -> DataFrame:
    """Join spans of a key that lie at most ``gap_minutes`` apart.

    ``spans`` has ``keys``, ``started``, ``ended`` and ``n_cards``; those of one key don't overlap.
    """
    order = Window.partitionBy(*keys).orderBy("started")
    gap = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(order))
    opens = F.coalesce(gap > gap_minutes * 60_000_000, F.lit(True)).cast("int")
    numbered = spans.withColumn("_opens", opens).withColumn(
        "_span", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, "_span").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"),
        F.sum("n_cards").alias("n_cards")).drop("_span")
