"""Geometry as plain Spark types.

* point:    ``STRUCT<x: DOUBLE, y: DOUBLE>``
* ring:     ``ARRAY<point>``, closed (last vertex equals the first)
* polygon:  ``ARRAY<ring>``, the shell first, then holes
* parts:    ``ARRAY<polygon>``, one entry for a POLYGON, several for a
            MULTIPOLYGON

Everything here is a Column expression over built-in functions and
higher-order functions, so it runs inside the JVM and never ships rows to
Python.  Callers name x and y explicitly; nothing swaps axes implicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Web Mercator (EPSG:3857) sphere radius in metres.
MERCATOR_RADIUS = 6378137.0

# One number in WKT: optional sign, digits with optional fraction, optional exponent.
WKT_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
WKT_VERTEX_RE = rf"^{WKT_NUMBER}\s+{WKT_NUMBER}$"

POINT_TYPE = "struct<x:double,y:double>"
RING_TYPE = f"array<{POINT_TYPE}>"
PARTS_TYPE = f"array<array<{RING_TYPE}>>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """Not null, not NaN, not infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def point(x, y) -> Column:
    """A point struct from two numeric columns."""
    return F.struct(_col(x).cast("double").alias("x"), _col(y).cast("double").alias("y"))


def rectangle_ring(min_x, min_y, max_x, max_y) -> Column:
    """Closed counter-clockwise ring of a rectangle."""
    x0, y0, x1, y1 = (_col(c) for c in (min_x, min_y, max_x, max_y))
    return F.array(point(x0, y0), point(x1, y0), point(x1, y1), point(x0, y1), point(x0, y0))


def corner_ring(min_x, min_y, max_x, max_y) -> Column:
    """Ring through the corners bottom-left, bottom-right, top-left, top-right.

    This vertex order crosses itself (a bow-tie); it is kept as given.
    """
    x0, y0, x1, y1 = (_col(c) for c in (min_x, min_y, max_x, max_y))
    return close_ring(F.array(point(x0, y0), point(x1, y0), point(x0, y1), point(x1, y1)))


def close_ring(ring) -> Column:
    """Append the first vertex when the ring is not closed yet."""
    r = _col(ring)
    return F.when(
        (F.size(r) > 0) & (F.element_at(r, 1) != F.element_at(r, -1)),
        F.concat(r, F.array(F.element_at(r, 1))),
    ).otherwise(r)


def ring_coords(ring, field: str) -> Column:
    return F.transform(_col(ring), lambda v: v[field])


def parts_coords(parts, field: str) -> Column:
    """All values of one coordinate over every part, ring and vertex."""
    return F.flatten(F.flatten(F.transform(
        _col(parts), lambda p: F.transform(p, lambda r: F.transform(r, lambda v: v[field])))))



def parts_bbox(parts) -> Column:
    """Bounding box of a geometry."""
    xs, ys = parts_coords(parts, "x"), parts_coords(parts, "y")
    return F.struct(F.array_min(xs).alias("min_x"), F.array_max(xs).alias("max_x"),
                    F.array_min(ys).alias("min_y"), F.array_max(ys).alias("max_y"))


def first_vertex(parts) -> Column:
    """First vertex of the first ring of the first part, null when empty."""
    return F.get(F.get(F.get(_col(parts), 0), 0), 0)


def vertex_count(parts) -> Column:
    return F.size(parts_coords(parts, "x"))


def ring_count(parts) -> Column:
    return F.aggregate(F.transform(_col(parts), lambda p: F.size(p)), F.lit(0), lambda a, b: a + b)


# --- WKT ---------------------------------------------------------------------

def parse_wkt(df: DataFrame, wkt: str, prefix: str = "_wkt") -> DataFrame:
    """Parse POLYGON / MULTIPOLYGON text in column ``wkt``.

    Adds ``{prefix}_parts`` (null unless valid) and ``{prefix}_reason``: null
    for a valid record, else the first rule broken (null, empty, unparsable,
    short_ring, unclosed).  A record is valid when it parses, is not empty,
    every vertex is two finite numbers and every ring has at least four
    vertices with the last equal to the first.  Self-crossing rings are valid.

    The steps are separate projections, so each nested array is built once
    and then only read.
    """
    raw = F.col(wkt)
    s = F.regexp_replace(raw, r"^\s+|\s+$", "")
    u = F.upper(s)
    rings = r"\(\s*\([^()]*\)(?:\s*,\s*\([^()]*\))*\s*\)"
    is_poly = u.rlike(rf"^POLYGON\s*{rings}\z")
    is_multi = u.rlike(rf"^MULTIPOLYGON\s*\(\s*{rings}(?:\s*,\s*{rings})*\s*\)\z")
    is_empty = u.rlike(r"^[A-Z]+\s+EMPTY$")
    inner = F.regexp_extract(s, r"(?s)^[A-Za-z]+\s*\((.*)\)$", 1)
    part_texts = (F.when(is_poly, F.array(inner))
                  .when(is_multi, F.split(inner, r"\)\s*\)\s*,\s*\(\s*\(")))
    shape = (F.when(raw.isNull(), F.lit("null")).when(is_empty, F.lit("empty"))
             .when(~(is_poly | is_multi), F.lit("unparsable")))
    step1 = df.withColumn(f"{prefix}_reason", shape).withColumn(f"{prefix}_texts", F.transform(
        part_texts, lambda p: F.transform(
            F.split(F.regexp_replace(p, r"^[\s(]+|[\s)]+$", ""), r"\)\s*,\s*\("),
            lambda r: F.split(F.regexp_replace(r, r"^\s+|\s+$", ""), r"\s*,\s*"))))
    texts = F.col(f"{prefix}_texts")
    vertices_ok = F.forall(F.flatten(texts), lambda ring: F.forall(ring, lambda v: v.rlike(WKT_VERTEX_RE)))

    def to_point(v):
        toks = F.split(v, r"\s+")
        return F.struct(F.get(toks, 0).try_cast("double").alias("x"),
                        F.get(toks, 1).try_cast("double").alias("y"))

    step2 = step1.withColumn(f"{prefix}_ok", vertices_ok).withColumn(
        f"{prefix}_parts", F.transform(texts, lambda p: F.transform(p, lambda r: F.transform(r, to_point))))
    parts = F.col(f"{prefix}_parts")
    rings = F.flatten(parts)
    finite_ok = F.forall(F.flatten(rings), lambda v: is_finite(v["x"]) & is_finite(v["y"]))
    long_ok = F.forall(rings, lambda r: F.size(r) >= 4)
    closed_ok = F.forall(rings, lambda r: F.element_at(r, 1) == F.element_at(r, -1))
    reason_col = F.col(f"{prefix}_reason")
    reason = (F.when(reason_col.isNotNull(), reason_col)
              .when(~F.coalesce(F.col(f"{prefix}_ok") & finite_ok, F.lit(False)), F.lit("unparsable"))
              .when(~long_ok, F.lit("short_ring"))
              .when(~closed_ok, F.lit("unclosed")))
    step3 = step2.withColumn(f"{prefix}_reason", reason)
    return (step3.withColumn(f"{prefix}_parts", F.when(F.col(f"{prefix}_reason").isNull(), parts))
            .drop(f"{prefix}_texts", f"{prefix}_ok"))


def _num_text(c: Column) -> Column:
    # Spark's double-to-text is exact: reading it back gives the same double.
    return c.cast("string")


def _ring_text(ring) -> Column:
    return F.concat(F.lit("("), F.array_join(F.transform(
        ring, lambda v: F.concat_ws(" ", _num_text(v["x"]), _num_text(v["y"]))), ", "), F.lit(")"))


def _polygon_text(rings) -> Column:
    return F.concat(F.lit("("), F.array_join(F.transform(rings, _ring_text), ", "), F.lit(")"))


def parts_wkt(parts) -> Column:
    """WKT text of a geometry: POLYGON for one part, MULTIPOLYGON for several."""
    p = _col(parts)
    return (F.when(F.size(p) == 1, F.concat(F.lit("POLYGON "), _polygon_text(F.get(p, 0))))
            .when(F.size(p) > 1, F.concat(F.lit("MULTIPOLYGON ("), F.array_join(
                F.transform(p, _polygon_text), ", "), F.lit(")"))))


def ring_wkt(ring) -> Column:
    """'POLYGON ((x y, ...))' of one closed ring."""
    return F.concat(F.lit("POLYGON ("), _ring_text(_col(ring)), F.lit(")"))


def point_wkt(x, y) -> Column:
    return F.concat(F.lit("POINT ("), _num_text(_col(x)), F.lit(" "), _num_text(_col(y)), F.lit(")"))


# --- coordinate systems ------------------------------------------------------

def mercator_lon(x) -> Column:
    return F.degrees(_col(x) / F.lit(MERCATOR_RADIUS))


def mercator_lat(y) -> Column:
    return F.degrees(F.atan(F.sinh(_col(y) / F.lit(MERCATOR_RADIUS))))


def mercator_to_degrees(parts) -> Column:
    """Reproject every vertex from Web Mercator metres to lon/lat degrees.

    The result keeps the point layout: x = longitude, y = latitude.
    """
    return F.transform(_col(parts), lambda p: F.transform(p, lambda r: F.transform(
        r, lambda v: F.struct(mercator_lon(v["x"]).alias("x"), mercator_lat(v["y"]).alias("y")))))


# --- GeoJSON -----------------------------------------------------------------

def parts_geojson(parts) -> Column:
    """GeoJSON geometry text: Polygon for one part, MultiPolygon for several."""
    p = _col(parts)

    def ring_pos(r):
        return F.transform(r, lambda v: F.array(v["x"], v["y"]))

    poly = F.to_json(F.struct(F.lit("Polygon").alias("type"),
                              F.transform(F.get(p, 0), ring_pos).alias("coordinates")))
    multi = F.to_json(F.struct(F.lit("MultiPolygon").alias("type"),
                               F.transform(p, lambda q: F.transform(q, ring_pos)).alias("coordinates")))
    return F.when(F.size(p) == 1, poly).when(F.size(p) > 1, multi)


def geojson_feature(parts, properties: Column) -> Column:
    """One GeoJSON Feature line; null properties are written as null."""
    props = F.to_json(properties, {"ignoreNullFields": "false"})
    return F.concat(F.lit('{"type":"Feature","geometry":'), parts_geojson(parts),
                    F.lit(',"properties":'), props, F.lit("}"))


# --- ring predicates ---------------------------------------------------------

def _orient(p, q, r) -> Column:
    return (q["x"] - p["x"]) * (r["y"] - p["y"]) - (q["y"] - p["y"]) * (r["x"] - p["x"])


def _within_box(p, q, r) -> Column:
    return ((F.least(p["x"], q["x"]) <= r["x"]) & (r["x"] <= F.greatest(p["x"], q["x"]))
            & (F.least(p["y"], q["y"]) <= r["y"]) & (r["y"] <= F.greatest(p["y"], q["y"])))


def segments_intersect(a, b, c, d) -> Column:
    """Closed segments ab and cd share at least one point."""
    o1, o2, o3, o4 = _orient(a, b, c), _orient(a, b, d), _orient(c, d, a), _orient(c, d, b)
    proper = (F.signum(o1) * F.signum(o2) < 0) & (F.signum(o3) * F.signum(o4) < 0)
    touch = (((o1 == 0) & _within_box(a, b, c)) | ((o2 == 0) & _within_box(a, b, d))
             | ((o3 == 0) & _within_box(c, d, a)) | ((o4 == 0) & _within_box(c, d, b)))
    return proper | touch


def self_crossing(ring) -> Column:
    """True when two edges of a closed ring that share no vertex intersect."""
    r = _col(ring)
    n = F.size(r) - 1  # number of edges

    def v(i):
        return F.element_at(r, i + 1)

    return F.coalesce(F.exists(
        F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
        lambda i: F.exists(
            F.sequence(i + 2, F.greatest(n - 1, i + 2)),
            lambda j: (j <= n - 1) & ~((i == 0) & (j == n - 1))
            & segments_intersect(v(i), v(i + 1), v(j), v(j + 1)))), F.lit(False))
