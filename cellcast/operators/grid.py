"""Extents, equal grids, stored grids and cell assignment.

An equal grid over an extent has edges ``X_i = min + (max - min) * i / n``
for ``i < n`` and ``X_n = max`` exactly.  Every comparison against a grid
uses those edge values, computed by one expression, so a point is never
placed by a division that rounds differently from the stored edge.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellcast.functions.geometry import is_finite
from cellcast.operators.sizing import unused_name
from cellcast.session import materialize


@dataclass(frozen=True)
class Extent:
    min_x: float | None
    max_x: float | None
    min_y: float | None
    max_y: float | None
    n_points: int

    @property
    def empty(self) -> bool:
        return self.n_points == 0 or self.min_x is None


def extent(df: DataFrame, x: str, y: str) -> DataFrame:
    """Bounding box and count of the rows with finite coordinates: one row."""
    ok = is_finite(x) & is_finite(y)
    return df.where(ok).agg(
        F.min(x).cast("double").alias("min_x"), F.max(x).cast("double").alias("max_x"),
        F.min(y).cast("double").alias("min_y"), F.max(y).cast("double").alias("max_y"),
        F.count(F.lit(1)).alias("n_points"))


def extent_of(df: DataFrame, x: str, y: str) -> Extent:
    """The one-row extent, fetched to the driver."""
    r = extent(df, x, y).first()
    return Extent(r["min_x"], r["max_x"], r["min_y"], r["max_y"], int(r["n_points"]))


def edge(lo: float, hi: float, i, n: int) -> Column:
    """Edge ``i`` of ``n`` equal steps from ``lo`` to ``hi``; edge ``n`` is ``hi``."""
    i = F.lit(i) if isinstance(i, int) else i
    inner = F.lit(lo) + (F.lit(hi) - F.lit(lo)) * i.cast("double") / F.lit(float(n))
    return F.when(i >= F.lit(n), F.lit(hi)).otherwise(inner)


def equal_grid(spark: SparkSession, ext: Extent, nx: int = 10, ny: int = 10, pad: float = 0.0) -> DataFrame:
    """All ``nx * ny`` cells of an equal grid over ``ext``.

    ``cell_id = ix * ny + iy``.  ``pad`` widens the extent on every side.
    A zero-width extent gives zero-width cells.  An empty extent gives no cells.
    """
    if nx < 1 or ny < 1:
        raise ValueError("nx and ny must be positive")
    if ext.empty:
        return spark.createDataFrame(
            [], "cell_id bigint, ix int, iy int, min_x double, max_x double, min_y double, max_y double")
    x0, x1 = ext.min_x - pad, ext.max_x + pad
    y0, y1 = ext.min_y - pad, ext.max_y + pad
    ids = spark.range(nx * ny).select(F.col("id").alias("cell_id"))
    ix = (F.col("cell_id") / F.lit(ny)).cast("int")
    iy = (F.col("cell_id") % F.lit(ny)).cast("int")
    return (ids.select("cell_id", ix.alias("ix"), iy.alias("iy"))
            .select("cell_id", "ix", "iy",
                    edge(x0, x1, F.col("ix"), nx).alias("min_x"), edge(x0, x1, F.col("ix") + 1, nx).alias("max_x"),
                    edge(y0, y1, F.col("iy"), ny).alias("min_y"), edge(y0, y1, F.col("iy") + 1, ny).alias("max_y")))


def _axis_guess(v: Column, lo: float, hi: float, n: int) -> Column:
    """Cell index along one axis by division, clamped to the grid; exact up to one step."""
    width = hi - lo
    if width <= 0:
        return F.lit(n - 1)
    g = F.floor((v - F.lit(lo)) / F.lit(width) * F.lit(float(n))).cast("int")
    return F.least(F.greatest(g, F.lit(0)), F.lit(n - 1))


def _axis_fix(v: Column, guess: Column, lo: float, hi: float, n: int) -> Column:
    """Half-open index ``X_i <= v < X_i+1`` (last range closed) from a guess; null outside."""
    if hi - lo > 0:
        down = v < edge(lo, hi, guess, n)
        up = (guess < F.lit(n - 1)) & (v >= edge(lo, hi, guess + 1, n))
        idx = F.when(down, guess - 1).when(up, guess + 1).otherwise(guess)
    else:
        idx = F.lit(n - 1)
    return F.when((v >= F.lit(lo)) & (v <= F.lit(hi)), idx)


def assign_cells(df: DataFrame, x: str, y: str, ext: Extent, nx: int = 10, ny: int = 10) -> DataFrame:
    """Tag each row with the one equal-grid cell holding it.

    Ranges are half-open ``X_ix <= x < X_ix+1`` except the last, which is
    closed, so every point of the extent gets exactly one cell.  Rows outside
    the grid or with missing coordinates get null ``ix``, ``iy`` and ``cell_id``.
    The division's guess is projected once and then corrected against the
    stored edges.
    """
    if ext.empty:
        return df.select("*", F.lit(None).cast("int").alias("ix"), F.lit(None).cast("int").alias("iy"),
                         F.lit(None).cast("bigint").alias("cell_id"))
    ok = is_finite(x) & is_finite(y)
    g = df.select("*", F.when(ok, _axis_guess(F.col(x), ext.min_x, ext.max_x, nx)).alias("_gx"),
                  F.when(ok, _axis_guess(F.col(y), ext.min_y, ext.max_y, ny)).alias("_gy"))
    ix = _axis_fix(F.col(x), F.col("_gx"), ext.min_x, ext.max_x, nx)
    iy = _axis_fix(F.col(y), F.col("_gy"), ext.min_y, ext.max_y, ny)
    return (g.select(*[F.col(c) for c in df.columns], ix.alias("ix"), iy.alias("iy"))
            .withColumn("cell_id", (F.col("ix").cast("bigint") * F.lit(ny) + F.col("iy"))))


def _closed_candidates(v: Column, idx: Column, lo: float, hi: float, n: int) -> Column:
    """Indices of every cell whose closed range holds ``v``: the half-open cell,
    plus the one below when ``v`` sits on its lower edge (all cells if the
    extent has zero width)."""
    if hi - lo <= 0:
        return F.when(idx.isNotNull(), F.sequence(F.lit(0), F.lit(n - 1)))
    on_lower = (idx > 0) & (v == edge(lo, hi, idx, n))
    return F.when(idx.isNotNull(), F.when(on_lower, F.array(idx - 1, idx)).otherwise(F.array(idx)))


def cells_touching(df: DataFrame, x: str, y: str, ext: Extent, nx: int = 10, ny: int = 10) -> DataFrame:
    """One row per (row, equal-grid cell) whose closed cell holds the point.

    A point on a shared edge lands in both cells and on a shared corner in
    up to four.  Only arithmetic: no join, no shuffle.
    """
    a = assign_cells(df, x, y, ext, nx, ny)
    cx = _closed_candidates(F.col(x), F.col("ix"), ext.min_x, ext.max_x, nx)
    cy = _closed_candidates(F.col(y), F.col("iy"), ext.min_y, ext.max_y, ny)
    return (a.withColumn("ix", F.explode(cx)).withColumn("iy", F.explode(cy))
            .withColumn("cell_id", F.col("ix").cast("bigint") * F.lit(ny) + F.col("iy")))


def ordinal(df: DataFrame, order: list[str], name: str = "ordinal") -> DataFrame:
    """Add a 0-based position in ascending ``order`` (ties in arbitrary order).

    Rows are sorted in key ranges, one for each task; a row's position is its
    place in its range plus the rows of all ranges before it.  Rows that are
    equal in ``order`` may be split over several ranges, so no key is too
    frequent.
    """
    tie, part, place, before = (unused_name(df, c) for c in ("tie", "part", "place", "before"))
    keys = [*[F.col(f"`{c}`") for c in order], F.col(tie)]
    # Written down, since ranges come from a sample that would differ the next time.
    ranges = materialize(df.withColumn(tie, F.monotonically_increasing_id())
                         .repartitionByRange(*keys).sortWithinPartitions(*keys).drop(tie)
                         .withColumn(part, F.spark_partition_id()).withColumn(place, F.monotonically_increasing_id()))
    # The id counts rows within a partition in its lower 33 bits.
    first = F.shiftleft(F.col(part).cast("bigint"), 33)
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy(part).agg(F.count(F.lit(1)).alias(before)).select(
        part, F.coalesce(F.sum(before).over(earlier), F.lit(0)).alias(before))
    # One row for each range.
    return (ranges.join(F.broadcast(totals), part)
            .withColumn(name, F.col(place) - first + F.col(before)).drop(part, place, before))


def with_row_id(df: DataFrame, order_by: list[str] | None = None, name: str = "row_id") -> DataFrame:
    """Give every row a unique id.

    Without ``order_by`` the id comes from the partition and position of the
    row (``monotonically_increasing_id``): unique and free, but it changes with
    the input's partitioning.  With ``order_by`` the id is the row's 0-based
    position in that order, repeatable across runs.
    """
    if order_by:
        return ordinal(df, list(order_by), name)
    return df.withColumn(name, F.monotonically_increasing_id())


def stored_cells(grid: DataFrame) -> DataFrame:
    """Number a stored grid's rows by ascending ``minx``, then ``miny``.

    Output: ``cell_id, min_x, max_x, min_y, max_y`` (x is whatever axis the
    grid file calls x).  The file's column order ``minx, maxx, miny, maxy``
    is read by name, never by position.
    """
    g = grid.select(F.col("minx").cast("double").alias("min_x"), F.col("maxx").cast("double").alias("max_x"),
                    F.col("miny").cast("double").alias("min_y"), F.col("maxy").cast("double").alias("max_y"))
    return ordinal(g, ["min_x", "min_y"], "cell_id").select("cell_id", "min_x", "max_x", "min_y", "max_y")
