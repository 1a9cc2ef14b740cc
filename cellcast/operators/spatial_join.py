"""Spatial joins of points to rectangles and to polygons.

Spark has no spatial join; a bare range predicate plans as a nested-loop
join.  Both joins here turn the geometry into an equi-join on a tile key
(the partition-based spatial join of Patel and DeWitt, SIGMOD 1996):

* rectangles are copied to every tile their box touches, each point goes to
  the one tile holding it, and the exact comparison runs on the joined
  pairs.  A point has one tile, so no pair appears twice.
* polygons are covered by a hierarchy of tiles.  A tile that no edge touches
  is wholly inside or outside; inside ones are kept as large as they can be, and
  points in them match without a look at any edge.  Only points in the small
  tiles along the border are tested.  For that, polygons are also cut into
  horizontal bands with the edges that reach into each: a ray towards +x counts
  crossings with the edges of its band (even-odd rule, per ring), plus an exact
  on-edge test.  Crossings use the half-open rule, so a ray through a vertex
  counts once (Hormann and Agathos, Computational Geometry 2001).

The tile side is chosen from the polygon layer, never from the points, so
the tile table stays bounded when the point table grows.  It is broadcast
only after its row count is checked; otherwise the join shuffles on the tile
key, and adaptive execution splits a hot tile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.functions.geometry import is_finite
from cellcast.operators.grid import ordinal
from cellcast.operators.sizing import (DEFAULT_BROADCAST_BYTES, DEFAULT_BROADCAST_ROWS, bounded, bounded_bytes,
                                       cpu_partitions, unused_name)
from cellcast.session import materialize

RECT_BOUNDS = ("min_x", "max_x", "min_y", "max_y")
# A rectangle spans at most this many tiles along an axis.
MAX_TILES_PER_AXIS = 64
# Bands per median polygon part height.
BANDS_PER_PART = 16
# Border tiles along the side of a median polygon part.
TILES_PER_PART = 32
# Sizes of tiles in a cover beyond the smallest, each with four times the side of the one before.
TILE_LEVELS = 3


def _tile_from_sizes(sizes: DataFrame, per_median: float, max_per_axis: int) -> float:
    r = sizes.agg(F.percentile_approx("_size", 0.5, 10000).alias("med"), F.max("_size").alias("mx")).first()
    med, mx = r["med"], r["mx"]
    if med is None or not med > 0:
        return float(mx) if mx is not None and mx > 0 else 1.0
    return max(float(med) / per_median, float(mx) / max_per_axis)


def rect_tile(rects: DataFrame) -> float:
    """Tile side for a rectangle layer: about its median size."""
    size = F.greatest(F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y"))
    return _tile_from_sizes(rects.select(size.alias("_size")), 1.0, MAX_TILES_PER_AXIS)


def tile_index(v: Column, t: float) -> Column:
    """Index of the tile (or band) of side ``t`` holding ``v``."""
    return F.floor(v / F.lit(t)).cast("bigint")


def rect_join(points: DataFrame, rects: DataFrame, x: str = "x", y: str = "y", boundary: bool = False,
              tile: float | None = None, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Pairs of points and rectangles holding them.

    ``rects`` has ``min_x, max_x, min_y, max_y`` and any attributes; ``points``
    has the ``x`` and ``y`` columns.  ``boundary=False`` keeps pairs with
    ``min_x < x < max_x`` and ``min_y < y < max_y``; ``boundary=True`` uses
    ``<=``.  Points with a missing or non-finite coordinate match nothing.
    Output: every point column followed by every rectangle column.
    """
    t = tile or rect_tile(rects)
    tiles = (rects.where(is_finite("min_x") & is_finite("max_x") & is_finite("min_y") & is_finite("max_y"))
             .withColumn("_tx", F.explode(F.sequence(tile_index(F.col("min_x"), t), tile_index(F.col("max_x"), t))))
             .withColumn("_ty", F.explode(F.sequence(tile_index(F.col("min_y"), t), tile_index(F.col("max_y"), t)))))
    pts = (points.where(is_finite(x) & is_finite(y))
           .withColumn("_tx", tile_index(F.col(x), t)).withColumn("_ty", tile_index(F.col(y), t)))
    px, py = F.col(x), F.col(y)
    if boundary:
        cond = (F.col("min_x") <= px) & (px <= F.col("max_x")) & (F.col("min_y") <= py) & (py <= F.col("max_y"))
    else:
        cond = (F.col("min_x") < px) & (px < F.col("max_x")) & (F.col("min_y") < py) & (py < F.col("max_y"))
    joined = pts.join(bounded(tiles, broadcast_rows), ["_tx", "_ty"]).where(cond)
    return joined.drop("_tx", "_ty")


def group_points(pairs: DataFrame, key: str, point_fields: list[str], distinct: bool = True,
                 name: str = "points") -> DataFrame:
    """Each rectangle key with the sorted array of its points.

    ``distinct=True`` keeps each distinct point once; ``False`` keeps repeated
    input rows.  Arrays are sorted by the point fields in order.  The arrays
    are built partially on each map task before the shuffle.
    """
    s = F.struct(*[F.col(c) for c in point_fields])
    agg = F.collect_set(s) if distinct else F.collect_list(s)
    return (pairs.groupBy(key).agg(F.sort_array(agg).alias(name))
            .withColumn(f"n_{name}", F.size(name).cast("bigint")))


def chunk_points(pairs: DataFrame, key: str, point_fields: list[str], distinct: bool = True, size: int = 10_000,
                 name: str = "points") -> DataFrame:
    """As ``group_points``, but in rows of at most ``size`` points: ``key``, ``chunk`` (from 0), the array and its length.

    All chunks but a key's last are full, and joined in order they are the
    array of ``group_points``.  The points of a key are numbered in parallel,
    so a key with a third of all points takes as many tasks as they need.
    """
    rows = pairs.select(key, *point_fields)
    number, first = unused_name(rows, "number"), unused_name(rows, "first")
    rows = ordinal(rows.distinct() if distinct else rows, [key, *point_fields], number)
    starts = rows.groupBy(F.col(key).alias("_key")).agg(F.min(number).alias(first))
    placed = rows.join(bounded(starts), F.col(key).eqNullSafe(F.col("_key")))
    chunk = F.floor((F.col(number) - F.col(first)) / size).cast("bigint")
    return (placed.groupBy(key, chunk.alias("chunk"))
            .agg(F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in point_fields]))).alias(name))
            .withColumn(f"n_{name}", F.size(name).cast("bigint")))


# --- polygons ----------------------------------------------------------------

def _edges_of_parts(shapes: DataFrame, key: str, parts: str) -> DataFrame:
    """One row per edge: (key, part, ring, x1, y1, x2, y2) plus the part's box."""
    p = shapes.select(F.col(key).alias("_key"), F.posexplode(parts).alias("_part", "_poly"))
    xs = F.flatten(F.transform("_poly", lambda r: F.transform(r, lambda v: v["x"])))
    ys = F.flatten(F.transform("_poly", lambda r: F.transform(r, lambda v: v["y"])))
    p = p.select("_key", "_part", "_poly",
                 F.array_min(xs).alias("_bx0"), F.array_max(xs).alias("_bx1"),
                 F.array_min(ys).alias("_by0"), F.array_max(ys).alias("_by1"))
    r = p.select("_key", "_part", "_bx0", "_bx1", "_by0", "_by1", F.posexplode("_poly").alias("_ring", "_r"))
    e = r.select("_key", "_part", "_bx0", "_bx1", "_by0", "_by1", "_ring", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("_r") - 1, F.lit(1))),
        lambda i: F.struct(F.element_at("_r", i)["x"].alias("x1"), F.element_at("_r", i)["y"].alias("y1"),
                           F.element_at("_r", i + 1)["x"].alias("x2"), F.element_at("_r", i + 1)["y"].alias("y2")))
    ).alias("_e"))
    return e.where(F.col("_e.x2").isNotNull()).select(
        "_key", "_part", "_bx0", "_bx1", "_by0", "_by1", "_ring", "_e.*")


def band_height(shapes: DataFrame, parts: str = "parts") -> float:
    """Band height for a polygon layer: a fraction of its median part height."""
    p = shapes.select(F.explode(parts).alias("_poly"))
    ys = F.flatten(F.transform("_poly", lambda r: F.transform(r, lambda v: v["y"])))
    sizes = p.select((F.array_max(ys) - F.array_min(ys)).alias("_size"))
    return _tile_from_sizes(sizes, float(BANDS_PER_PART), 4096)


def polygon_bands(edges: DataFrame, band: float) -> DataFrame:
    """One row per (key, part, band) with the edges that reach into it."""
    e = edges.withColumn("_band", F.explode(F.sequence(
        tile_index(F.least("y1", "y2"), band), tile_index(F.greatest("y1", "y2"), band))))
    return e.groupBy("_key", "_part", "_band").agg(
        F.collect_list(F.struct("_ring", "x1", "y1", "x2", "y2")).alias("_edges"))


def border_tiles(edges: DataFrame, side: float) -> DataFrame:
    """Every tile that an edge of a part touches, column by column along the edge."""
    low, high = F.least("x1", "x2"), F.greatest("x1", "x2")
    columns = edges.withColumn("_tx", F.explode(F.sequence(tile_index(low, side), tile_index(high, side))))
    slope = F.when(F.col("x1") != F.col("x2"), (F.col("y2") - F.col("y1")) / (F.col("x2") - F.col("x1")))
    at = [F.col("y1") + (F.least(F.greatest(x * side, low), high) - F.col("x1")) * slope for x in (F.col("_tx"), F.col("_tx") + 1)]
    # A little more than the exact heights, so that rounding loses no tile.
    bottom = F.coalesce(F.least(*at), F.least("y1", "y2")) - side * 1e-6
    top = F.coalesce(F.greatest(*at), F.greatest("y1", "y2")) + side * 1e-6
    return columns.select("_key", "_part", "_tx", F.explode(F.sequence(
        tile_index(bottom, side), tile_index(top, side))).alias("_ty")).distinct()


def tile_cover(edges: DataFrame, bands: DataFrame, band: float, side: float) -> DataFrame:
    """Tiles of each part: ``_level``, ``_tx``, ``_ty`` and whether all of the tile is ``_inside``.

    Tiles of level 0 have the length ``side``, those of each further level four
    times as much.
    No place of a part is in two of its tiles.
    """
    tile = ["_key", "_part", "_tx", "_ty"]
    border = materialize(border_tiles(edges, side))
    levels = [border] + [border.select("_key", "_part", *[F.shiftright(c, 2 * n).alias(c) for c in ("_tx", "_ty")]).distinct()
                         for n in range(1, TILE_LEVELS + 1)]
    spans = [F.sequence(*[F.shiftright(tile_index(F.col(c), side), 2 * TILE_LEVELS) for c in ends]) for ends in (("_bx0", "_bx1"), ("_by0", "_by1"))]
    box = edges.select("_key", "_part", "_bx0", "_bx1", "_by0", "_by1").distinct()
    tiles = box.select("_key", "_part", F.explode(spans[0]).alias("_tx"), "_by0", "_by1").select(
        "_key", "_part", "_tx", F.explode(spans[1]).alias("_ty"))
    free = tiles.join(levels[-1], tile, "left_anti").withColumn("_level", F.lit(TILE_LEVELS))
    for n in range(TILE_LEVELS):
        smaller = levels[n + 1]
        for c in ("_tx", "_ty"):
            smaller = smaller.withColumn(c, F.explode(F.array(*[F.col(c) * 4 + i for i in range(4)])))
        free = free.unionByName(smaller.join(levels[n], tile, "left_anti").withColumn("_level", F.lit(n)))
    # No edge touches these tiles, so their centres stand for all of them.
    length = F.lit(side) * F.pow(F.lit(4.0), F.col("_level"))
    centres = free.withColumn("_px", (F.col("_tx") + 0.5) * length).withColumn("_py", (F.col("_ty") + 0.5) * length)
    met = centres.withColumn("_band", tile_index(F.col("_py"), band)).join(bands, ["_key", "_part", "_band"])
    inside = _hits(met, [*tile, "_level"], False).select(*tile, "_level", F.lit(True).alias("_inside"))
    return inside.unionByName(border.select(*tile, F.lit(0).alias("_level"), F.lit(False).alias("_inside")))


def _on_edge(e, px: Column, py: Column) -> Column:
    cross = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
    return ((cross == 0) & (F.least(e["x1"], e["x2"]) <= px) & (px <= F.greatest(e["x1"], e["x2"]))
            & (F.least(e["y1"], e["y2"]) <= py) & (py <= F.greatest(e["y1"], e["y2"])))


def _crosses(e, px: Column, py: Column) -> Column:
    straddles = (e["y1"] > py) != (e["y2"] > py)
    x_at = e["x1"] + (py - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])
    return straddles & (px < x_at)


def _hits(met: DataFrame, group: list[str], boundary: bool) -> DataFrame:
    """Of rows (``_px``, ``_py``, ``_edges`` of one part's band), those in the part; ``group`` tells them apart."""
    px, py = F.col("_px"), F.col("_py")
    flags = met.select("_px", "_py", *group, F.explode("_edges").alias("_e")).select(
        "_px", "_py", *group, F.col("_e._ring").alias("_ring"),
        _on_edge(F.col("_e"), px, py).cast("int").alias("_on"), _crosses(F.col("_e"), px, py).cast("int").alias("_x"))
    rings = flags.groupBy("_px", "_py", *group, "_ring").agg(F.max("_on").alias("_on"), (F.sum("_x") % 2).alias("_odd"))
    whole = rings.groupBy("_px", "_py", *group).agg(
        F.max("_on").alias("_on"),
        F.max(F.when(F.col("_ring") == 0, F.col("_odd"))).alias("_shell"),
        F.max(F.when(F.col("_ring") > 0, F.col("_odd"))).alias("_hole"))
    inside = (F.coalesce(F.col("_shell"), F.lit(0)) == 1) & (F.coalesce(F.col("_hole"), F.lit(0)) == 0)
    return whole.where((F.col("_on") == 1) | inside if boundary else (F.col("_on") == 0) & inside)


def polygon_join(points: DataFrame, shapes: DataFrame, key: str, x: str = "x", y: str = "y",
                 parts: str = "parts", boundary: bool = False, band: float | None = None,
                 broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Pairs of points and polygon shapes holding them.

    ``shapes`` has a key column and a ``parts`` geometry column in the points'
    units; ``points`` has ``x`` and ``y``.  With ``boundary=False`` a point
    matches when it is in the interior of some part (inside the shell, outside
    every hole, on no edge); with ``boundary=True`` points on any edge match
    too.  Each (point row, shape) pair appears once.

    The work runs once per distinct location, which matters when many rows
    share one position; the matches are then joined back to the point rows on
    the exact coordinates.  Locations are hash-partitioned on their coordinates
    before they meet the (broadcast) tiles and bands, so the per-edge flags are
    summed per location, part and ring by aggregations that need no further
    shuffle; all the arithmetic is generated code.
    Output: every point column plus ``key``.
    """
    h = band or band_height(shapes, parts)
    # Built once and read several times: cut the lineage.
    edges = materialize(_edges_of_parts(shapes, key, parts))
    bands = materialize(polygon_bands(edges, h))
    sizes = edges.select("_key", "_part", F.greatest(F.col("_bx1") - F.col("_bx0"), F.col("_by1") - F.col("_by0")).alias("_size"))
    side = _tile_from_sizes(sizes.distinct(), float(TILES_PER_PART), 4 << 2 * TILE_LEVELS)
    cover = materialize(tile_cover(edges, bands, h, side))
    # distinct() collapses repeats map-side before its shuffle, so a location
    # shared by a third of all rows costs one row.  Two joins below read them.  Every
    # location has a band; the second join asks for that, and if it is said here, the
    # plans of both are equal up to the shuffle, which then runs once.
    locs = (points.where(is_finite(x) & is_finite(y) & tile_index(F.col(y), h).isNotNull())
            .select(F.col(x).alias("_px"), F.col(y).alias("_py")).distinct()
            .repartition(cpu_partitions(points.sparkSession), "_px", "_py"))
    levels = F.explode(F.array(*[F.lit(n) for n in range(TILE_LEVELS + 1)]))
    placed = locs.select("_px", "_py", tile_index(F.col("_px"), side).alias("_x0"), tile_index(F.col("_py"), side).alias("_y0"),
                         levels.alias("_level")).select(
        "_px", "_py", "_level", F.expr("shiftright(_x0, 2 * _level)").alias("_tx"), F.expr("shiftright(_y0, 2 * _level)").alias("_ty"))
    met = placed.join(bounded(cover), ["_level", "_tx", "_ty"]).select("_px", "_py", "_key", "_part", "_inside")
    # Band rows carry edge arrays: size the broadcast in bytes (about 48 per edge).
    band_bytes = F.lit(64) + F.size("_edges") * F.lit(48)
    near = met.where(~F.col("_inside")).withColumn("_band", tile_index(F.col("_py"), h)).join(
        bounded_bytes(bands, band_bytes, broadcast_bytes), ["_key", "_part", "_band"])
    found = met.where("_inside").select("_px", "_py", "_key").unionByName(
        _hits(near, ["_key", "_part"], boundary).select("_px", "_py", "_key"))
    matches = found.distinct().withColumnRenamed("_key", key)
    pts = points.where(is_finite(x) & is_finite(y))
    # The match table is derived, so its size is known only at run time:
    # adaptive execution turns this join into a broadcast when it is small,
    # and splits a hot location's partition when it is not.
    out = pts.join(matches, (pts[x] == matches["_px"]) & (pts[y] == matches["_py"]))
    return out.drop("_px", "_py")
