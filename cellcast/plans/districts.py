"""The boundary layer: ingest, exports, and joins of points to districts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellcast.functions.geometry import first_vertex, geojson_feature, parts_bbox, parts_wkt
from cellcast.functions.timecols import local_date
from cellcast.operators.shapes import parse_shapes, shape_summary, to_degrees, vertex_table
from cellcast.operators.sizing import bounded
from cellcast.operators.spatial_join import chunk_points, group_points, polygon_join
from cellcast.plans import inputs
from cellcast.plans import reference_sql as R
from cellcast.session import join_path, materialize, new_run_dir
from cellcast.sources.geotext import write_lines
from cellcast.sources.shapefile import decode_shapefiles
from cellcast.sources.tables import read_table

log = logging.getLogger("cellcast")

FEATURE_PROPERTIES = ("shape_id", "layer", "record_no", "name", "population")


def district_shape_ingest_job(spark: SparkSession, layer: DataFrame, out_dir: str | None) -> DataFrame:
    """Validate, reproject and export a WKT boundary layer."""
    valid, quarantine = parse_shapes(layer)
    deg = to_degrees(valid)
    if out_dir:
        write_lines(deg, parts_wkt("parts"), join_path(out_dir, "wkt"))
        props = F.struct(*[F.col(p) for p in FEATURE_PROPERTIES])
        write_lines(deg, geojson_feature("parts", props), join_path(out_dir, "geojson"))
        quarantine.drop("parts").write.parquet(join_path(out_dir, "quarantine"))
    return shape_summary(valid)


def district_shape_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Valid boundary records with their sizes and boxes in degrees; exports written."""
    return district_shape_ingest_job(spark, read_table(spark, folder, inputs.DISTRICT_SHAPES),
                                     new_run_dir(spark, "district_shape_ingest"))


def shapefile_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Polygons and attributes of every usable shapefile record; the others are written with the reason."""
    found = materialize(decode_shapefiles(read_table(spark, folder, inputs.BOUNDARY_FILES)))
    found.where("reason is not null").select("layer", "record_no", "reason").write.parquet(
        join_path(new_run_dir(spark, "shapefile_ingest"), "quarantine"))
    return found.where("reason is null").drop("reason")


def shape_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Box of every valid geometry in stored metres."""
    valid, _ = inputs.shapes(spark, folder)
    return valid.select("shape_id", parts_bbox("parts").alias("b")).select("shape_id", "b.*")


def shape_first_vertex(spark: SparkSession, folder: str) -> DataFrame:
    """First vertex of every valid geometry, as written."""
    valid, _ = inputs.shapes(spark, folder)
    return valid.select("shape_id", first_vertex("parts").alias("v")).select("shape_id", "v.x", "v.y")


def district_reproject(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex of every valid geometry in lon/lat degrees."""
    deg = inputs.shapes_in_degrees(spark, folder)
    return vertex_table(deg).select("shape_id", "part", "ring", "seq", F.col("x").alias("lon"), F.col("y").alias("lat"))


def shape_wkt_dump(spark: SparkSession, folder: str) -> DataFrame:
    """WKT of every valid geometry in stored metres, also written as text lines."""
    valid, _ = inputs.shapes(spark, folder)
    out = valid.select("shape_id", parts_wkt("parts").alias("wkt"))
    out.select("wkt").write.text(join_path(new_run_dir(spark, "shape_wkt_dump"), "wkt"))
    return out


def shape_geojson_export(spark: SparkSession, folder: str) -> DataFrame:
    """A GeoJSON Feature in degrees for every valid shape, also written as lines."""
    deg = inputs.shapes_in_degrees(spark, folder)
    props = F.struct(*[F.col(p) for p in FEATURE_PROPERTIES])
    out = deg.select("shape_id", geojson_feature("parts", props).alias("feature"))
    out.select("feature").write.text(join_path(new_run_dir(spark, "shape_geojson_export"), "geojson"))
    return out


def _district_matches(spark: SparkSession, folder: str, boundary: bool) -> DataFrame:
    deg = inputs.shapes_in_degrees(spark, folder)
    pts = inputs.carded_points(spark, folder)
    pairs = polygon_join(pts, deg.select("shape_id", "parts"), "shape_id", "longitude", "latitude",
                         boundary=boundary)
    layers = deg.select("shape_id", "layer")
    return pairs.join(bounded(layers), "shape_id").select("shape_id", "layer", "id", "latitude", "longitude")


def district_incident_join(spark: SparkSession, folder: str) -> DataFrame:
    """Carded points strictly inside district and microdistrict polygons."""
    return _district_matches(spark, folder, False)


def district_incident_touch(spark: SparkSession, folder: str) -> DataFrame:
    """Carded points inside or on the boundary of district polygons."""
    return _district_matches(spark, folder, True)


def district_incident_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct carded ids strictly inside each valid shape, zero for shapes with none."""
    counts = district_incident_join(spark, folder).groupBy("shape_id").agg(F.count(F.lit(1)).alias("n_cards"))
    valid, _ = inputs.shapes(spark, folder)
    base = valid.select("shape_id", "layer", F.trim("name").alias("name"))
    return base.join(counts, "shape_id", "left").select(
        "shape_id", "layer", "name", F.coalesce("n_cards", F.lit(0)).cast("bigint").alias("n_cards"))


def district_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct matched ids per shape and local day of their latest card's incident time."""
    m = district_incident_join(spark, folder).select("shape_id", "id")
    cur = inputs.current(spark, folder).select(F.col("id").alias("_cid"), "datetime")
    j = m.join(cur, m["id"] == cur["_cid"])
    return j.groupBy("shape_id", local_date("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("n_cards"))


def district_victim_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cards with victims strictly inside each valid shape, and their victims; zero for shapes with none.

    Victims are counted per card first (one row per card), so a card with many
    victims never multiplies the point-in-polygon rows.
    """
    per_card = inputs.victims(spark, folder).groupBy("cardid").agg(F.count(F.lit(1)).alias("_victims"))
    m = district_incident_join(spark, folder).select("shape_id", "id")
    j = m.join(per_card, m["id"] == per_card["cardid"])
    counts = j.groupBy("shape_id").agg(F.count(F.lit(1)).alias("n_cards"),
                                       F.sum("_victims").cast("bigint").alias("n_victims"))
    valid, _ = inputs.shapes(spark, folder)
    base = valid.select("shape_id", "layer", F.trim("name").alias("name"))
    return base.join(counts, "shape_id", "left").select(
        "shape_id", "layer", "name", F.coalesce("n_cards", F.lit(0)).cast("bigint").alias("n_cards"),
        F.coalesce("n_victims", F.lit(0)).cast("bigint").alias("n_victims"))


def landmark_district_join(spark: SparkSession, folder: str) -> DataFrame:
    """Points of interest strictly inside district polygons; x = longitude."""
    deg = inputs.shapes_in_degrees(spark, folder)
    pts = read_table(spark, folder, inputs.CITY_POINTS)
    return polygon_join(pts, deg.select("shape_id", "parts"), "shape_id", "x", "y", boundary=False).select(
        "shape_id", "point_id", "kind")


def district_point_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Each shape that touches a carded point, with the sorted set of such points."""
    return group_points(_touching_points(spark, folder), "shape_id", ["x", "y", "id"])


def district_point_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """As the point sets, in sorted chunks of at most 1,000 points, for shapes with any number of them."""
    return chunk_points(_touching_points(spark, folder), "shape_id", ["x", "y", "id"], size=1_000)


def _touching_points(spark: SparkSession, folder: str) -> DataFrame:
    return district_incident_touch(spark, folder).select(
        "shape_id", F.col("latitude").alias("x"), F.col("longitude").alias("y"), "id")


def district_monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cards, their victims and offenders per valid shape and local month, months without any included.

    Victims and offenders are counted per card first, so that neither multiplies the other.
    """
    matched = district_incident_join(spark, folder).select("shape_id", "id")
    cur = inputs.current(spark, folder).select(F.col("id").alias("_cid"), F.trunc(local_date("datetime"), "month").alias("month"))
    victims = inputs.victims(spark, folder).groupBy(F.col("cardid").alias("_vid")).agg(F.count(F.lit(1)).alias("_victims"))
    offenders = read_table(spark, folder, inputs.OFFENDERS).groupBy(F.col("cardid").alias("_oid")).agg(
        F.count(F.lit(1)).alias("_offenders"))
    rows = (matched.join(cur, matched["id"] == cur["_cid"]).join(victims, matched["id"] == victims["_vid"], "left")
            .join(offenders, matched["id"] == offenders["_oid"], "left"))
    # At most one row per shape and month from here on.
    counts = materialize(rows.groupBy("shape_id", "month").agg(
        F.count(F.lit(1)).alias("n_cards"), F.sum("_victims").alias("n_victims"), F.sum("_offenders").alias("n_offenders")))
    months = counts.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null").select(
        F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    valid, _ = inputs.shapes(spark, folder)
    calendar = valid.select("shape_id", "population").join(F.broadcast(months))
    full = calendar.join(counts, ["shape_id", "month"], "left").select(
        "shape_id", "month", "population",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_cards", "n_victims", "n_offenders")])
    before = F.lag("n_cards").over(Window.partitionBy("shape_id").orderBy("month"))
    rate = F.when(F.col("population") != 0, 1000.0 * F.col("n_cards") / F.col("population"))
    return full.select("shape_id", "month", "n_cards", "n_victims", "n_offenders", rate.alias("per_1000"),
                       (F.col("n_cards") - before).alias("change"))


# --- Reference SQL (DuckDB) stating each result; the tests compare the jobs with it.

_CARDED_POINTS = """
pts AS (SELECT DISTINCT id, latitude, longitude FROM card_coordinates
        WHERE isfinite(latitude) AND isfinite(longitude) AND id IN (SELECT id FROM call_cards))"""

SHAPE_BOUNDS_SQL = f"""
WITH {R.SHAPE_VERTICES}
SELECT shape_id, min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y FROM verts GROUP BY shape_id
"""

SHAPE_FIRST_VERTEX_SQL = f"""
WITH {R.SHAPE_VERTICES}
SELECT shape_id, x, y FROM verts WHERE part = 0 AND ring = 0 AND seq = 0
"""

DISTRICT_REPROJECT_SQL = f"""
WITH {R.SHAPE_VERTICES}, {R.SHAPE_EDGES}
SELECT shape_id, part, ring, seq, x AS lon, y AS lat FROM dverts
"""

DISTRICT_SHAPE_INGEST_SQL = f"""
WITH {R.SHAPE_VERTICES}, {R.SHAPE_EDGES},
agg AS (SELECT shape_id, CAST(count(DISTINCT part) AS INT) AS n_parts,
               CAST(count(DISTINCT (part, ring)) AS INT) AS n_rings, CAST(count(*) AS INT) AS n_vertices,
               min(x) AS min_lon, max(x) AS max_lon, min(y) AS min_lat, max(y) AS max_lat
        FROM dverts GROUP BY shape_id)
SELECT v.shape_id, v.layer, v.record_no, trim(v.name) AS name, a.n_parts, a.n_rings, a.n_vertices,
       a.min_lon, a.max_lon, a.min_lat, a.max_lat
FROM valid v JOIN agg a USING (shape_id)
"""

SHAPE_CELL_COVER_SQL = f"""
WITH {R.SHAPE_VERTICES}, {R.SHAPE_EDGES}, {R.CELLS},
box AS (SELECT shape_id, min(x) AS min_lon, max(x) AS max_lon, min(y) AS min_lat, max(y) AS max_lat
        FROM dverts GROUP BY shape_id)
SELECT b.shape_id, c.cell_id FROM box b JOIN cells c
  ON c.min_x <= b.max_lat AND c.max_x >= b.min_lat AND c.min_y <= b.max_lon AND c.max_y >= b.min_lon
"""


def _district_join_sql(boundary: bool) -> str:
    return f"""
WITH {R.SHAPE_VERTICES}, {R.SHAPE_EDGES}, {_CARDED_POINTS}, {R.point_in_shapes('pts', 'longitude', 'latitude', boundary)}
SELECT h.shape_id, v.layer, p.id, p.latitude, p.longitude
FROM hits h JOIN pts p ON p.longitude = h.px AND p.latitude = h.py JOIN valid v ON v.shape_id = h.shape_id
"""


DISTRICT_INCIDENT_JOIN_SQL = _district_join_sql(False)
DISTRICT_INCIDENT_TOUCH_SQL = _district_join_sql(True)

DISTRICT_INCIDENT_COUNTS_SQL = f"""
WITH {R.SHAPE_VERTICES}, {R.SHAPE_EDGES}, {_CARDED_POINTS}, {R.point_in_shapes('pts', 'longitude', 'latitude', False)},
m AS (SELECT h.shape_id, count(DISTINCT p.id) AS n FROM hits h JOIN pts p ON p.longitude = h.px AND p.latitude = h.py
      GROUP BY h.shape_id)
SELECT v.shape_id, v.layer, trim(v.name) AS name, CAST(coalesce(m.n, 0) AS BIGINT) AS n_cards
FROM valid v LEFT JOIN m USING (shape_id)
"""

DISTRICT_DAILY_COUNTS_SQL = f"""
WITH {R.SHAPE_VERTICES}, {R.SHAPE_EDGES}, {_CARDED_POINTS}, {R.CURRENT_CARDS},
{R.point_in_shapes('pts', 'longitude', 'latitude', False)}
SELECT h.shape_id, {R.local_date('c.datetime')} AS day, count(DISTINCT p.id) AS n_cards
FROM hits h JOIN pts p ON p.longitude = h.px AND p.latitude = h.py JOIN cur c ON c.id = p.id
GROUP BY 1, 2
"""

LANDMARK_DISTRICT_JOIN_SQL = f"""
WITH {R.SHAPE_VERTICES}, {R.SHAPE_EDGES}, {R.point_in_shapes('city_points', 'x', 'y', False)}
SELECT h.shape_id, p.point_id, p.kind FROM hits h JOIN city_points p ON p.x = h.px AND p.y = h.py
"""

DISTRICT_VICTIM_COUNTS_SQL = f"""
WITH {R.SHAPE_VERTICES}, {R.SHAPE_EDGES}, {_CARDED_POINTS}, {R.point_in_shapes('pts', 'longitude', 'latitude', False)},
v AS (SELECT cardid, count(*) AS n FROM card_victims GROUP BY cardid),
m AS (SELECT DISTINCT h.shape_id, p.id FROM hits h JOIN pts p ON p.longitude = h.px AND p.latitude = h.py),
c AS (SELECT m.shape_id, count(*) AS n_cards, sum(v.n) AS n_victims FROM m JOIN v ON v.cardid = m.id GROUP BY m.shape_id)
SELECT s.shape_id, s.layer, trim(s.name) AS name, CAST(coalesce(c.n_cards, 0) AS BIGINT) AS n_cards,
       CAST(coalesce(c.n_victims, 0) AS BIGINT) AS n_victims
FROM valid s LEFT JOIN c USING (shape_id)
"""

DISTRICT_POINT_SETS_SQL = f"""
SELECT shape_id, list(struct_pack(x := latitude, y := longitude, id := id) ORDER BY latitude, longitude, id) AS points,
       count(*) AS n_points
FROM ({DISTRICT_INCIDENT_TOUCH_SQL}) GROUP BY shape_id
"""

DISTRICT_POINT_CHUNKS_SQL = R.point_chunks(f"SELECT shape_id, unnest(points) AS pt FROM ({DISTRICT_POINT_SETS_SQL})", "shape_id", 1_000)

DISTRICT_MONTHLY_REPORT_SQL = f"""
WITH {R.CURRENT_CARDS}, {R.SHAPE_VERTICES},
m AS (SELECT j.shape_id, j.id, CAST(date_trunc('month', {R.local_date('cur.datetime')}) AS DATE) AS month
      FROM ({DISTRICT_INCIDENT_JOIN_SQL}) j JOIN cur ON cur.id = j.id),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m),
r AS (SELECT d.shape_id, d.population, months.month, count(m.id) AS n_cards,
             CAST(coalesce(sum((SELECT count(*) FROM card_victims v WHERE v.cardid = m.id)), 0) AS BIGINT) AS n_victims,
             CAST(coalesce(sum((SELECT count(*) FROM card_offenders o WHERE o.cardid = m.id)), 0) AS BIGINT) AS n_offenders
      FROM valid d CROSS JOIN months LEFT JOIN m ON m.shape_id = d.shape_id AND m.month = months.month GROUP BY ALL)
SELECT shape_id, month, n_cards, n_victims, n_offenders, 1000.0 * n_cards / nullif(population, 0) AS per_1000,
       n_cards - lag(n_cards) OVER (PARTITION BY shape_id ORDER BY month) AS change
FROM r
"""
