"""Boundary layers stored as WKT: validation, reprojection, flattening."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.session import materialize
from cellcast.functions.geometry import (close_ring, mercator_lat, mercator_lon, mercator_to_degrees, parse_wkt,
                                        ring_count, vertex_count)


def parse_shapes(shapes: DataFrame, wkt: str = "wkt", checkpointed: bool = True) -> tuple[DataFrame, DataFrame]:
    """Split a WKT layer into valid records (with ``parts``) and a quarantine.

    Null, empty, unclosed and unparsable geometries go to the quarantine with
    a ``reason``; self-crossing rings stay.  A geometry repeated under two
    records stays twice.

    With ``checkpointed`` the parsed layer is checkpointed once to the shared
    checkpoint folder: filters on the parse result would otherwise be pushed
    below it and parse every record twice, and jobs read the layer several
    times.  A boundary layer is bounded in size, so this is cheap.
    """
    parsed = parse_wkt(shapes, wkt, "_g")
    if checkpointed:
        parsed = materialize(parsed)
    valid = parsed.where(F.col("_g_reason").isNull()).withColumnRenamed("_g_parts", "parts").drop("_g_reason")
    quarantine = parsed.where(F.col("_g_reason").isNotNull()).withColumnRenamed("_g_reason", "reason").drop(
        "_g_parts")
    return valid, quarantine


def to_degrees(valid: DataFrame, parts: str = "parts") -> DataFrame:
    """Replace ``parts`` (Web Mercator metres) with lon/lat degrees."""
    return valid.withColumn(parts, mercator_to_degrees(parts))


def shape_summary(valid: DataFrame) -> DataFrame:
    """Per record: counts of parts, rings and vertices and the box in degrees."""
    xs = F.flatten(F.flatten(F.transform("parts", lambda p: F.transform(p, lambda r: F.transform(r, lambda v: v["x"])))))
    ys = F.flatten(F.flatten(F.transform("parts", lambda p: F.transform(p, lambda r: F.transform(r, lambda v: v["y"])))))
    return valid.select(
        "shape_id", "layer", "record_no", F.trim("name").alias("name"),
        F.size("parts").cast("int").alias("n_parts"), ring_count("parts").cast("int").alias("n_rings"),
        vertex_count("parts").cast("int").alias("n_vertices"),
        # Both projections are monotone, so the box of the converted vertices
        # is the converted box.
        mercator_lon(F.array_min(xs)).alias("min_lon"), mercator_lon(F.array_max(xs)).alias("max_lon"),
        mercator_lat(F.array_min(ys)).alias("min_lat"), mercator_lat(F.array_max(ys)).alias("max_lat"))


def vertex_table(valid: DataFrame, key: str = "shape_id", parts: str = "parts") -> DataFrame:
    """One row per vertex: key, part, ring, seq, x, y, in stored order."""
    p = valid.select(key, F.posexplode(parts).alias("part", "_poly"))
    r = p.select(key, "part", F.posexplode("_poly").alias("ring", "_ring"))
    v = r.select(key, "part", "ring", F.posexplode("_ring").alias("seq", "_v"))
    return v.select(key, F.col("part").cast("int"), F.col("ring").cast("int"), F.col("seq").cast("int"),
                    F.col("_v.x").alias("x"), F.col("_v.y").alias("y"))


def polygons_from_vertices(vertices: DataFrame, key: str, order: str = "seq", x: str = "x", y: str = "y",
                           ring: str | None = None, part: str | None = None) -> DataFrame:
    """Build a geometry table from ordered vertex rows: ``key, parts``.

    Vertices are grouped per key (and part and ring when given), put in
    ``order`` and each ring is closed when its last vertex differs from the
    first.  Ring 0 of a part is its shell.  A ring's vertices are one group,
    bounded by the geometry, not by the table.
    """
    part_col = F.col(part) if part else F.lit(0)
    ring_col = F.col(ring) if ring else F.lit(0)
    v = vertices.select(F.col(key).alias(key), part_col.alias("_part"), ring_col.alias("_ring"),
                        F.col(order).alias("_seq"), F.struct(F.col(x).cast("double").alias("x"),
                                                             F.col(y).cast("double").alias("y")).alias("_v"))
    rings = v.groupBy(key, "_part", "_ring").agg(F.sort_array(F.collect_list(F.struct("_seq", "_v"))).alias("_r"))
    rings = rings.select(key, "_part", "_ring", close_ring(F.col("_r")["_v"]).alias("_ring_pts"))
    polys = rings.groupBy(key, "_part").agg(F.sort_array(F.collect_list(F.struct("_ring", "_ring_pts"))).alias("_p"))
    polys = polys.select(key, "_part", F.col("_p")["_ring_pts"].alias("_poly"))
    return polys.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("_part", "_poly"))).alias("_g")).select(
        key, F.col("_g")["_poly"].alias("parts"))
