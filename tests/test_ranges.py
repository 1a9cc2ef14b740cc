"""Range extracts: every row arrives once, whatever the bounds."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.sources.ranges import range_predicates, read_in_ranges


def test_predicates_cover_every_row_once(spark):
    df = spark.createDataFrame([(i,) for i in [None, -5, 0, 1, 9, 10, 11, 50, 99, 100, 250, None]], "id long")
    for lower, upper, parts in ((0, 100, 7), (10, 11, 3), (0, 0, 4), (5, 1000, 1)):
        scans = [df.where(F.expr(p)) for p in range_predicates("id", lower, upper, parts)]
        got = sorted(reduce(DataFrame.unionAll, scans).collect(), key=lambda r: (r[0] is not None, r[0] or 0))
        want = sorted(df.collect(), key=lambda r: (r[0] is not None, r[0] or 0))
        assert got == want


def test_read_in_ranges_keeps_rows_and_makes_contiguous_ranges(spark):
    df = spark.range(1000).select(((F.col("id") * 7919) % 1009).alias("k"))
    out = read_in_ranges(df, "k", 5)
    assert sorted(r[0] for r in out.collect()) == sorted(r[0] for r in df.collect())
    spans = out.select(F.spark_partition_id().alias("p"), "k").groupBy("p").agg(
        F.min("k").alias("lo"), F.max("k").alias("hi")).orderBy("lo").collect()
    assert all(a["hi"] < b["lo"] for a, b in zip(spans, spans[1:]))
