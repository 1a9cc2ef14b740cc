"""Parallel range extracts: JDBC tables and queries, and any DataFrame source.

A table is split into ranges of one numeric column.  The first range also
takes nulls and values below the lower bound, the last takes values above
the upper bound, and inner ranges are half-open, so every row arrives in
exactly one range whatever bounds are used.  Credentials and URLs are
arguments, never defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.operators.sizing import cpu_partitions

def range_predicates(column: str, lower: int, upper: int, parts: int) -> list[str]:
    """SQL predicates splitting ``column`` into ``parts`` ranges that cover every row."""
    if parts < 1:
        raise ValueError("parts must be at least 1")
    if parts == 1 or upper <= lower:
        return ["1 = 1"]
    step = (upper - lower) / parts
    cuts = [int(lower + round(step * i)) for i in range(1, parts)]
    cuts = sorted(set(c for c in cuts if lower < c <= upper))
    q = f'"{column}"' if not column.isidentifier() else column
    preds = [f"{q} < {cuts[0]} OR {q} IS NULL"]
    preds += [f"{q} >= {a} AND {q} < {b}" for a, b in zip(cuts, cuts[1:])]
    preds.append(f"{q} >= {cuts[-1]}")
    return preds


def read_jdbc(spark: SparkSession, url: str, table: str, column: str | None = None,
              lower: int | None = None, upper: int | None = None, parts: int | None = None,
              **options) -> DataFrame:
    """Read a whole database table, in parallel ranges of ``column`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in options.items():
        reader = reader.option(k, v)
    if column:
        reader = (reader.option("partitionColumn", column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", parts))
    return reader.load()


def read_jdbc_query(spark: SparkSession, url: str, sql: str, column: str | None = None,
                    lower: int | None = None, upper: int | None = None, parts: int | None = None,
                    **options) -> DataFrame:
    """Read the result of ``sql``, evaluated by the database.

    The query is wrapped as a derived table so it can be read in ranges.
    """
    return read_jdbc(spark, url, f"({sql}) q", column, lower, upper, parts, **options)


def read_in_ranges(df: DataFrame, column: str, parts: int | None = None) -> DataFrame:
    """Spread any source over ``parts`` contiguous ranges of ``column``.

    By default there are as many ranges as the source has files, and at least
    one for each core.  The column is sampled first; then rows are range-partitioned on the column (nulls
    in the first range, values beyond the sampled bounds in the first or last),
    so every row arrives exactly once and each task holds one id range, as a
    parallel range extract from a database would.
    """
    if parts is None:
        parts = max(len(df.inputFiles()), cpu_partitions(df.sparkSession))
    if parts < 1:
        raise ValueError("parts must be at least 1")
    return df.repartitionByRange(parts, F.col(column))
