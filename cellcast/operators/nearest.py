"""The nearest landmark of every kind, by distance on the sphere.

Landmarks of each kind form a tree of grid cells.  All places go down their
trees together, one join per level.  A place keeps only cells that may hold
its nearest landmark: those no further at best than another one is at worst.
So it meets a few cells per level however far away it is, and however many
landmarks there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellcast.functions.geometry import is_finite
from cellcast.operators.sizing import bounded, cpu_partitions
from cellcast.session import materialize

# Metres; the equatorial radius of the Earth.
EARTH_RADIUS = 6378137.0
# Each level halves both axes; the deepest has 2**24 cells along an axis.
DEEPEST = 24
# The tree grows until no cell holds more landmarks of one kind than this.
CELL_LANDMARKS = 32
# Cells within this of the best (of the sphere's radius; 6 micrometres on Earth) are kept, for rounding.
SLACK = 1e-12

_AXES = ("_px", "_py", "_pz")


def sphere_distance(lat1, lon1, lat2, lon2) -> Column:
    """Metres between two positions in degrees, by the haversine formula."""
    lat1, lon1, lat2, lon2 = (F.radians(c) for c in (lat1, lon1, lat2, lon2))
    h = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return F.lit(2 * EARTH_RADIUS) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _with_position(df: DataFrame) -> DataFrame:
    """Add the point of the unit sphere at longitude ``x`` and latitude ``y``."""
    lon, lat = F.radians("x"), F.radians("y")
    return df.withColumns(dict(zip(_AXES, (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)))))


def _cell(level: int) -> Column:
    """Number of the cell of ``level`` that holds a landmark; level 0 is one cell."""
    shift = DEEPEST - level
    return F.shiftright("_ix", shift) * F.lit(1 << DEEPEST) + F.shiftright("_iy", shift)


def _with_grid_place(landmarks: DataFrame) -> DataFrame:
    ext = landmarks.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ("x", "y") for f in (F.min, F.max)]).first()
    steps = 1 << DEEPEST

    def along(c: str) -> Column:
        low, high = ext[f"min_{c}"], ext[f"max_{c}"]
        if low is None or low == high:
            return F.lit(0).cast("long")
        return F.least(F.floor((F.col(c) - low) / (high - low) * steps), F.lit(steps - 1)).cast("long")
    return landmarks.withColumns({"_ix": along("x"), "_iy": along("y")})


def nearest_landmarks(places: DataFrame, landmarks: DataFrame, cell_landmarks: int = CELL_LANDMARKS,
                      broadcast_rows: int = 1_000_000) -> DataFrame:
    """``x``, ``y``, ``kind``, ``point_id`` and ``distance_m`` for every distinct place and kind.

    ``places`` has ``x`` (longitude) and ``y`` (latitude) in degrees,
    ``landmarks`` also ``point_id`` and ``kind``.  Of equally near landmarks
    the one with the smallest id counts.  Rows without a finite position, and
    landmarks without a kind, are left out.  The kinds are few: they reach the
    driver, since the result has a row for each of them and every place.
    """
    fine = is_finite("x") & is_finite("y")
    marks = landmarks.where(fine & F.col("kind").isNotNull()).groupBy("kind", "x", "y").agg(F.min("point_id").alias("point_id"))
    marks = materialize(_with_position(_with_grid_place(materialize(marks))))
    depth = 1
    while depth < DEEPEST and not marks.groupBy("kind", _cell(depth).alias("cell")).count().where(
            F.col("count") > cell_landmarks).isEmpty():
        depth += 1
    kinds = F.lit([r["kind"] for r in marks.select("kind").distinct().collect()]).cast("array<string>")
    # A number for each place lets one partitioning serve all levels.
    distinct = materialize(places.where(fine).select("x", "y").distinct().withColumn("_place", F.monotonically_increasing_id()))
    place = ["_place", "x", "y", *_AXES]
    near = _with_position(distinct.repartition(cpu_partitions(places.sparkSession), "_place")).select(
        *place, F.explode(kinds).alias("kind"), F.lit(0).cast("long").alias("cell"))
    each = Window.partitionBy("_place", "kind")
    for level in range(1, depth + 1):
        cells = marks.select("kind", _cell(level - 1).alias("cell"), _cell(level).alias("child"), *_AXES).groupBy(
            "kind", "cell", "child").agg(*[f(a).alias(f"{f.__name__}{a}") for a in _AXES for f in (F.min, F.max)])
        ways = [(F.col(f"min{a}") - F.col(a), F.col(a) - F.col(f"max{a}")) for a in _AXES]
        at_best = F.sqrt(sum(F.pow(F.greatest(below, above, F.lit(0.0)), 2) for below, above in ways))
        at_worst = F.sqrt(sum(F.pow(F.greatest(F.abs(below), F.abs(above)), 2) for below, above in ways))
        met = near.join(bounded(cells, broadcast_rows), ["kind", "cell"]).select(
            *place, "kind", F.col("child").alias("cell"), at_best.alias("_best"), at_worst.alias("_worst"))
        near = met.withColumn("_reach", F.min("_worst").over(each)).where(F.col("_best") <= F.col("_reach") + SLACK).select(
            *place, "kind", "cell")
    last = marks.select("kind", _cell(depth).alias("cell"), "point_id", F.col("x").alias("_x"), F.col("y").alias("_y"))
    met = near.join(bounded(last, broadcast_rows), ["kind", "cell"]).select(
        "_place", "x", "y", "kind", "point_id", sphere_distance("y", "x", "_y", "_x").alias("distance_m"))
    least = met.withColumn("_least", F.min("distance_m").over(each)).where("distance_m = _least")
    return least.groupBy("_place", "kind").agg(
        *[F.first(c).alias(c) for c in ("x", "y", "distance_m")], F.min("point_id").alias("point_id")).select(
        "x", "y", "kind", "point_id", "distance_m")
