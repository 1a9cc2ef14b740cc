"""Grids: occupancy of an equal grid, tagging with a stored grid, cell joins and counts."""

from __future__ import annotations

from dataclasses import dataclass
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.geometry import corner_ring, is_finite, point_wkt, rectangle_ring, ring_wkt, self_crossing
from cellcast.functions.timecols import local_date
from cellcast.operators.cards import attach_cards
from cellcast.operators.grid import (Extent, assign_cells, cells_touching, edge, equal_grid, extent, extent_of,
                                    stored_cells)
from cellcast.operators.series import count_by_period
from cellcast.operators.sizing import bounded
from cellcast.operators.shapes import shape_summary
from cellcast.operators.spatial_join import chunk_points, group_points, polygon_join, rect_join, rect_tile, tile_index
from cellcast.operators.typing import INCIDENT_TEXT_COLUMNS, type_incidents, type_positions
from cellcast.plans import inputs
from cellcast.plans import reference_sql as R
from cellcast.session import join_path, materialize, new_run_dir
from cellcast.sources.csv import read_csv, text_schema, write_csv
from cellcast.sources.tables import read_table

log = logging.getLogger("cellcast")

GRID_SIDE = 10
GRID_CSV_COLUMNS = ("minX", "maxX", "minY", "maxY")


@dataclass
class GridOccupancy:
    grid: DataFrame
    occupied: DataFrame
    extent: Extent
    grid_path: str | None = None
    quarantine_path: str | None = None


def positions(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return type_positions(read_table(spark, folder, inputs.RAW_POSITIONS))


def raw_position_load(spark: SparkSession, folder: str) -> DataFrame:
    """The position file typed by column position: x, y, call_id, source.

    Rows whose coordinates do not parse are written to a quarantine.
    """
    valid, quarantine = positions(spark, folder)
    write_csv(quarantine, join_path(new_run_dir(spark, "raw_position_load"), "quarantine"))
    return valid


def grid_csv_frame(grid: DataFrame) -> DataFrame:
    """A grid's bounds in the exported column order minX, maxX, minY, maxY."""
    return grid.select(*[F.col(c).alias(n) for c, n in zip(("min_x", "max_x", "min_y", "max_y"), GRID_CSV_COLUMNS)])


def occupancy(valid: DataFrame, grid: DataFrame, ext: Extent, nx: int, ny: int) -> DataFrame:
    """Cells holding at least one position, closed edges, with their counts."""
    counts = (cells_touching(valid, "x", "y", ext, nx, ny)
              .groupBy("cell_id").agg(F.count(F.lit(1)).alias("n_positions")))
    # The grid has nx * ny rows by construction, so it is broadcast as is.
    return counts.join(F.broadcast(grid.select("cell_id", "min_x", "max_x", "min_y", "max_y")), "cell_id").select(
        "cell_id", "min_x", "max_x", "min_y", "max_y", "n_positions")


def grid_occupancy_job(spark: SparkSession, raw_positions: DataFrame, out_dir: str | None,
                       nx: int = GRID_SIDE, ny: int = GRID_SIDE) -> GridOccupancy:
    """Type positions, grid their extent, write the grid, count occupied cells.

    The typed coordinates are checkpointed once: the extent needs a full pass
    before the grid exists, and the count needs another.
    """
    valid, quarantine = type_positions(raw_positions)
    valid = materialize(valid.select("x", "y"))
    ext = extent_of(valid, "x", "y")
    grid = equal_grid(spark, ext, nx, ny)
    res = GridOccupancy(grid=grid, occupied=occupancy(valid, grid, ext, nx, ny), extent=ext)
    if out_dir:
        res.grid_path = write_csv(grid_csv_frame(grid), join_path(out_dir, "grid"), header=True, single_file=True)
        res.quarantine_path = write_csv(quarantine, join_path(out_dir, "quarantine"))
        occupied = Observation("occupied")
        path = join_path(out_dir, "occupied")
        res.occupied.observe(occupied, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        log.info("grid_occupancy: %d occupied cells", occupied.get["rows"])
        res.occupied = spark.read.parquet(path)
    return res


def grid_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Occupied cells of a 10 x 10 equal grid over the position file."""
    raw = read_table(spark, folder, inputs.RAW_POSITIONS)
    return grid_occupancy_job(spark, raw, new_run_dir(spark, "grid_occupancy")).occupied


def grid_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the position grid as a headed CSV, read it back and raise if a bound changed."""
    raw = read_table(spark, folder, inputs.RAW_POSITIONS)
    valid, _ = type_positions(raw)
    grid = equal_grid(spark, extent_of(valid, "x", "y"), GRID_SIDE, GRID_SIDE)
    path = write_csv(grid_csv_frame(grid), join_path(new_run_dir(spark, "grid_csv_export"), "grid"),
                     header=True, single_file=True)
    schema = ", ".join(f"{c} double" for c in GRID_CSV_COLUMNS)
    stored = read_csv(spark, path, schema=schema)
    if not (stored.exceptAll(grid_csv_frame(grid)).isEmpty() and grid_csv_frame(grid).exceptAll(stored).isEmpty()):
        raise RuntimeError(f"the grid read back from {path} differs from the computed one")
    return stored


def bowtie_cell_join(spark: SparkSession, folder: str) -> DataFrame:
    """Positions against self-crossing corner-order cell rings, boundaries included."""
    valid, _ = positions(spark, folder)
    ext = extent_of(valid, "x", "y")
    grid = equal_grid(spark, ext, GRID_SIDE, GRID_SIDE)
    rings = grid.select("cell_id", F.array(F.array(corner_ring("min_x", "min_y", "max_x", "max_y"))).alias("parts"))
    pairs = polygon_join(valid, rings, "cell_id", "x", "y", boundary=True)
    return pairs.select("cell_id", "call_id", "x", "y")


# --- the stored grid ---------------------------------------------------------

def incident_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """The incident export typed and validated.

    Rows that fail a rule are written to a quarantine with the failing column.
    """
    raw = read_table(spark, folder, inputs.INCIDENT_EXPORT, text_schema(INCIDENT_TEXT_COLUMNS))
    valid, quarantine = type_incidents(raw)
    write_csv(quarantine, join_path(new_run_dir(spark, "incident_csv_load"), "quarantine"))
    return valid


POINT_FIELDS = ["x", "y", "id"]
# Points that one row holds at most.
POINT_CHUNK = 1_000

TAGGED_COLUMNS = ["cell_id", "min_x", "max_x", "min_y", "max_y", "id", "latitude", "longitude",
                  "addresstext", "createddatetime"]


def tag_incidents(incidents: DataFrame, cells: DataFrame) -> DataFrame:
    """Each typed incident with the stored cell strictly holding it."""
    pairs = rect_join(incidents, cells, "latitude", "longitude", boundary=False)
    return pairs.select(*TAGGED_COLUMNS)


def incident_cell_tagging_job(spark: SparkSession, raw_incidents: DataFrame, grid: DataFrame,
                              out_dir: str | None) -> DataFrame:
    """Type incidents, tag them with the stored grid, write tagged rows and the quarantine.

    With ``out_dir`` the rows are computed once, for the CSV and for the caller;
    CSV doesn't keep every text as it was, so it isn't read back.
    """
    valid, quarantine = type_incidents(raw_incidents)
    tagged = tag_incidents(valid, stored_cells(grid))
    if not out_dir:
        return tagged
    tagged = materialize(tagged)
    rows = Observation("tagged")
    write_csv(tagged.observe(rows, F.count(F.lit(1)).alias("rows")), join_path(out_dir, "tagged"))
    write_csv(quarantine, join_path(out_dir, "quarantine"))
    log.info("incident_cell_tagging: %d tagged rows", rows.get["rows"])
    return tagged


def tagged_incidents(spark: SparkSession, folder: str) -> DataFrame:
    valid, _ = type_incidents(read_table(spark, folder, inputs.INCIDENT_EXPORT))
    return tag_incidents(valid, inputs.cells(spark, folder))


def incident_cell_tagging(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents tagged with the stored cell strictly holding them, written as CSV."""
    return incident_cell_tagging_job(
        spark, read_table(spark, folder, inputs.INCIDENT_EXPORT), read_table(spark, folder, inputs.PLANNING_GRID),
        new_run_dir(spark, "incident_cell_tagging"))


def tagged_incident_wkt(spark: SparkSession, folder: str) -> DataFrame:
    """The tagging join flattened to WKT text and attributes."""
    t = tagged_incidents(spark, folder)
    return t.select(ring_wkt(rectangle_ring("min_x", "min_y", "max_x", "max_y")).alias("cell_wkt"), "cell_id",
                    point_wkt("latitude", "longitude").alias("point_wkt"), "id", "addresstext", "createddatetime")


def daily_joined_counts_frame(spark: SparkSession, folder: str) -> DataFrame:
    t = tagged_incidents(spark, folder)
    return count_by_period(t, "createddatetime", "day", name="createddatetime", as_double=True).select(
        "count", "createddatetime")


def daily_joined_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged incident rows per local day, as a double, written headerless."""
    counts = materialize(daily_joined_counts_frame(spark, folder))
    write_csv(counts, join_path(new_run_dir(spark, "daily_joined_counts"), "counts"), header=False)
    return counts


def grid_cell_rectangles(spark: SparkSession, folder: str) -> DataFrame:
    """Stored cells numbered repeatably, each as a closed counter-clockwise ring."""
    c = inputs.cells(spark, folder)
    return c.select("cell_id", rectangle_ring("min_x", "min_y", "max_x", "max_y").alias("ring"),
                    "min_x", "max_x", "min_y", "max_y")


def cell_rings_from_corners(spark: SparkSession, folder: str) -> DataFrame:
    """Stored cells as rings in corner order, kept self-crossing."""
    c = inputs.cells(spark, folder).select("cell_id", corner_ring("min_x", "min_y", "max_x", "max_y").alias("ring"))
    return c.select("cell_id", "ring", self_crossing("ring").alias("self_crossing"))


def _point_cell_pairs(spark: SparkSession, folder: str, boundary: bool, distinct_points: bool = True) -> DataFrame:
    if distinct_points:
        pts = inputs.located_points(spark, folder)
    else:
        pts = inputs.coordinates(spark, folder).where(is_finite("latitude") & is_finite("longitude"))
    return rect_join(pts, inputs.cells(spark, folder), "latitude", "longitude", boundary=boundary)


def cell_join_within(spark: SparkSession, folder: str) -> DataFrame:
    """Points and the stored cells holding them strictly."""
    return _point_cell_pairs(spark, folder, False).select("cell_id", "id", "latitude", "longitude")


def cell_join_intersects(spark: SparkSession, folder: str) -> DataFrame:
    """Points and every stored cell they touch, edges included."""
    return _point_cell_pairs(spark, folder, True).select("cell_id", "id", "latitude", "longitude")


def _cell_points(spark: SparkSession, folder: str) -> DataFrame:
    return _point_cell_pairs(spark, folder, True, distinct_points=False).select(
        "cell_id", F.col("latitude").alias("x"), F.col("longitude").alias("y"), "id")


def cell_point_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Each occupied stored cell with its sorted set of distinct points."""
    return group_points(_cell_points(spark, folder), "cell_id", POINT_FIELDS)


def cell_point_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each occupied stored cell with all its point rows, repeats kept."""
    return group_points(_cell_points(spark, folder), "cell_id", POINT_FIELDS, distinct=False)


def cell_point_set_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct points of each occupied stored cell in sorted chunks of at most 1,000, for cells of any size."""
    return chunk_points(_cell_points(spark, folder), "cell_id", POINT_FIELDS, size=POINT_CHUNK)


def cell_point_list_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """All point rows of each occupied stored cell in sorted chunks of at most 1,000, repeats kept."""
    return chunk_points(_cell_points(spark, folder), "cell_id", POINT_FIELDS, distinct=False, size=POINT_CHUNK)


def cell_incident_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct carded ids strictly inside each stored cell."""
    pairs = rect_join(inputs.carded_points(spark, folder), inputs.cells(spark, folder),
                      "latitude", "longitude", boundary=False)
    return pairs.groupBy("cell_id").agg(F.count(F.lit(1)).alias("n_cards"))


def cell_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Getis-Ord Gi* of every stored cell: how far the incidents of a cell and its neighbours exceed the grid's mean."""
    counts = cell_incident_counts(spark, folder)
    cells = inputs.cells(spark, folder).join(counts, "cell_id", "left").select(
        "cell_id", "min_x", "max_x", "min_y", "max_y", F.coalesce("n_cards", F.lit(0)).cast("bigint").alias("n_cards"))
    cells = materialize(cells)
    x = F.col("n_cards").cast("double")
    total = cells.agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("mean"), F.var_pop(x).alias("var")).first()
    # Cells share an edge or a corner exactly when they have a corner in common.
    corners = F.explode(F.array(*[F.struct(F.col(a).alias("x"), F.col(b).alias("y"))
                                  for a in ("min_x", "max_x") for b in ("min_y", "max_y")])).alias("corner")
    near = cells.select(F.col("cell_id").alias("near_id"), F.col("n_cards").alias("near"), corners)
    pairs = cells.select("cell_id", "n_cards", corners).join(near, "corner").drop("corner").distinct()
    sums = pairs.groupBy("cell_id", "n_cards").agg(F.sum("near").alias("sum"), F.count(F.lit(1)).alias("w"))
    n, mean, var = total["n"], total["mean"] or 0.0, total["var"] or 0.0
    spread = F.sqrt(F.lit(var) * (n * F.col("w") - F.col("w") * F.col("w")) / max(n - 1, 1))
    return sums.select("cell_id", "n_cards", F.when(spread > 0, (F.col("sum") - F.col("w") * mean) / spread).alias("z"))


def cell_victim_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct carded ids with victims, and their victims, strictly inside each stored cell."""
    per_card = (inputs.victims(spark, folder).groupBy("cardid").agg(F.count(F.lit(1)).alias("_victims")))
    pts = inputs.carded_points(spark, folder)
    pts = pts.join(per_card, pts["id"] == per_card["cardid"]).drop("cardid")
    pairs = rect_join(pts, inputs.cells(spark, folder), "latitude", "longitude", boundary=False)
    per = pairs.groupBy("cell_id", "id").agg(F.first("_victims").alias("_victims"))
    return per.groupBy("cell_id").agg(F.count(F.lit(1)).alias("n_cards"),
                                      F.sum("_victims").cast("bigint").alias("n_victims"))


def layer_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Box and count of usable coordinate rows, x = latitude."""
    return extent(inputs.coordinates(spark, folder), "latitude", "longitude")


def city_point_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Box and count of the points of interest, x = longitude."""
    return extent(read_table(spark, folder, inputs.CITY_POINTS), "x", "y")


def equal_grid_cells(spark: SparkSession, folder: str) -> DataFrame:
    """All cells of a 10 x 10 equal grid over the points of interest."""
    ext = extent_of(read_table(spark, folder, inputs.CITY_POINTS), "x", "y")
    return equal_grid(spark, ext, GRID_SIDE, GRID_SIDE)


def point_cell_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every point of interest in exactly one cell of the grid over its extent."""
    pts = read_table(spark, folder, inputs.CITY_POINTS)
    ext = extent_of(pts, "x", "y")
    return assign_cells(pts, "x", "y", ext, GRID_SIDE, GRID_SIDE).select("point_id", "cell_id", "ix", "iy")


def shape_cell_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid shape with every stored cell its box in degrees overlaps.

    Boxes are tiled like rectangles; a pair is kept only in the tile holding
    the lower-left corner of the two boxes' overlap, so it appears once.
    """
    valid, _ = inputs.shapes(spark, folder)
    boxes = shape_summary(valid).select("shape_id", F.col("min_lat").alias("s_x0"), F.col("max_lat").alias("s_x1"),
                                        F.col("min_lon").alias("s_y0"), F.col("max_lon").alias("s_y1"))
    cells = inputs.cells(spark, folder)
    t = rect_tile(cells)

    def tiles(df, x0, x1, y0, y1):
        return (df.withColumn("_tx", F.explode(F.sequence(tile_index(F.col(x0), t), tile_index(F.col(x1), t))))
                .withColumn("_ty", F.explode(F.sequence(tile_index(F.col(y0), t), tile_index(F.col(y1), t)))))

    ct = tiles(cells, "min_x", "max_x", "min_y", "max_y")
    st = tiles(boxes, "s_x0", "s_x1", "s_y0", "s_y1")
    j = st.join(bounded(ct), ["_tx", "_ty"]).where(
        (F.col("min_x") <= F.col("s_x1")) & (F.col("max_x") >= F.col("s_x0"))
        & (F.col("min_y") <= F.col("s_y1")) & (F.col("max_y") >= F.col("s_y0")))
    own = ((tile_index(F.greatest("min_x", "s_x0"), t) == F.col("_tx"))
           & (tile_index(F.greatest("min_y", "s_y0"), t) == F.col("_ty")))
    return j.where(own).select("shape_id", "cell_id")


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows of every input layer and rows of the strict cell join."""
    names = [inputs.CARDS, inputs.COORDINATES, inputs.PLANNING_GRID, inputs.DISTRICT_SHAPES, inputs.CITY_POINTS,
             inputs.INCIDENT_EXPORT]
    frames = [read_table(spark, folder, n).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(n).alias("layer"), "n_rows") for n in names]
    frames.append(cell_join_within(spark, folder).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("cell_join_within").alias("layer"), "n_rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def daily_counts_in_derived_grid(spark: SparkSession, folder: str, nx: int = GRID_SIDE, ny: int = GRID_SIDE) -> DataFrame:
    """Incidents strictly inside an equal grid over their own extent, per local day.

    Rows are the coordinate rows that have a card (repeats included).  Each
    point's cell comes from arithmetic against the grid's edges, so no join
    with the grid is needed; points on an edge count nowhere.
    """
    cur = inputs.current(spark, folder)
    rows = attach_cards(inputs.coordinates(spark, folder), cur, "inner", ("createddatetime",))
    # Two passes (the extent, then the counts) read one narrow checkpoint
    # instead of repeating the version reduction and the join.
    rows = materialize(rows.where(is_finite("latitude") & is_finite("longitude"))
                       .select("latitude", "longitude", "createddatetime"))
    ext = extent_of(rows, "latitude", "longitude")
    if ext.empty:
        return spark.createDataFrame([], "count double, createddatetime date")
    a = assign_cells(rows, "latitude", "longitude", ext, nx, ny)
    # A point strictly inside its half-open cell is on neither of its edges.
    strict = (F.col("cell_id").isNotNull()
              & (F.col("latitude") != edge(ext.min_x, ext.max_x, F.col("ix"), nx))
              & (F.col("latitude") != edge(ext.min_x, ext.max_x, F.col("ix") + 1, nx))
              & (F.col("longitude") != edge(ext.min_y, ext.max_y, F.col("iy"), ny))
              & (F.col("longitude") != edge(ext.min_y, ext.max_y, F.col("iy") + 1, ny)))
    # Counting with a condition, rather than filtering first, keeps the cell
    # arithmetic in one projection instead of copying it into a pushed filter.
    counts = a.groupBy(local_date("createddatetime").alias("createddatetime")).agg(
        F.count(F.when(strict, F.lit(1))).cast("double").alias("count"))
    return counts.where((F.col("count") > 0) & F.col("createddatetime").isNotNull()).select("count", "createddatetime")


# --- Reference SQL (DuckDB) stating each result; the tests compare the jobs with it.

def _equal_edges(ext: str, lo: str, hi: str, name: str, n: int = GRID_SIDE) -> str:
    return (f"{name} AS (SELECT i, {R.grid_edge(lo, hi, 'i', n)} AS lo, {R.grid_edge(lo, hi, 'i + 1', n)} AS hi "
            f"FROM {ext}, range({n}) AS t(i))")


INCIDENT_CSV_LOAD_SQL = f"WITH {R.TYPED_INCIDENTS} SELECT * FROM typed"

RAW_POSITION_LOAD_SQL = f"WITH {R.TYPED_POSITIONS} SELECT * FROM pos"

INCIDENT_CELL_TAGGING_SQL = f"""
WITH {R.TYPED_INCIDENTS}, {R.CELLS}
SELECT c.cell_id, c.min_x, c.max_x, c.min_y, c.max_y, t.id, t.latitude, t.longitude, t.addresstext, t.createddatetime
FROM typed t JOIN cells c ON c.min_x < t.latitude AND t.latitude < c.max_x AND c.min_y < t.longitude AND t.longitude < c.max_y
"""

DAILY_JOINED_COUNTS_SQL = f"""
WITH {R.TYPED_INCIDENTS}, {R.CELLS}
SELECT CAST(count(*) AS DOUBLE) AS count, {R.local_date('t.createddatetime')} AS createddatetime
FROM typed t JOIN cells c ON c.min_x < t.latitude AND t.latitude < c.max_x AND c.min_y < t.longitude AND t.longitude < c.max_y
WHERE t.createddatetime IS NOT NULL GROUP BY 2
"""

GRID_CELL_RECTANGLES_SQL = f"""
WITH {R.CELLS}
SELECT cell_id, [{{'x': min_x, 'y': min_y}}, {{'x': max_x, 'y': min_y}}, {{'x': max_x, 'y': max_y}},
                 {{'x': min_x, 'y': max_y}}, {{'x': min_x, 'y': min_y}}] AS ring, min_x, max_x, min_y, max_y
FROM cells
"""

CELL_RINGS_FROM_CORNERS_SQL = f"""
WITH {R.CELLS}
SELECT cell_id, [{{'x': min_x, 'y': min_y}}, {{'x': max_x, 'y': min_y}}, {{'x': min_x, 'y': max_y}},
                 {{'x': max_x, 'y': max_y}}, {{'x': min_x, 'y': min_y}}] AS ring,
       (max_x > min_x AND max_y > min_y) AS self_crossing
FROM cells
"""

CELL_JOIN_WITHIN_SQL = f"""
WITH {R.CELLS}, {R.POINTS}
SELECT c.cell_id, p.id, p.latitude, p.longitude FROM pts p JOIN cells c
  ON c.min_x < p.latitude AND p.latitude < c.max_x AND c.min_y < p.longitude AND p.longitude < c.max_y
"""

CELL_JOIN_INTERSECTS_SQL = f"""
WITH {R.CELLS}, {R.POINTS}
SELECT c.cell_id, p.id, p.latitude, p.longitude FROM pts p JOIN cells c
  ON c.min_x <= p.latitude AND p.latitude <= c.max_x AND c.min_y <= p.longitude AND p.longitude <= c.max_y
"""

_CELL_PAIRS_ALL_ROWS = f"""
WITH {R.CELLS},
pairs AS (SELECT c.cell_id, {{'x': g.latitude, 'y': g.longitude, 'id': g.id}} AS pt
  FROM card_coordinates g JOIN cells c
    ON c.min_x <= g.latitude AND g.latitude <= c.max_x AND c.min_y <= g.longitude AND g.longitude <= c.max_y
  WHERE isfinite(g.latitude) AND isfinite(g.longitude))"""

CELL_POINT_SETS_SQL = _CELL_PAIRS_ALL_ROWS + """
SELECT cell_id, list_sort(list(DISTINCT pt)) AS points, CAST(count(DISTINCT pt) AS BIGINT) AS n_points
FROM pairs GROUP BY cell_id
"""

CELL_POINT_LISTS_SQL = _CELL_PAIRS_ALL_ROWS + """
SELECT cell_id, list_sort(list(pt)) AS points, CAST(count(*) AS BIGINT) AS n_points FROM pairs GROUP BY cell_id
"""

CELL_POINT_SET_CHUNKS_SQL = R.point_chunks(f"SELECT cell_id, unnest(points) AS pt FROM ({CELL_POINT_SETS_SQL})", "cell_id", POINT_CHUNK)
CELL_POINT_LIST_CHUNKS_SQL = R.point_chunks(f"SELECT cell_id, unnest(points) AS pt FROM ({CELL_POINT_LISTS_SQL})", "cell_id", POINT_CHUNK)

CELL_INCIDENT_COUNTS_SQL = f"""
WITH {R.CELLS}, {R.POINTS}
SELECT c.cell_id, count(DISTINCT p.id) AS n_cards FROM pts p JOIN cells c
  ON c.min_x < p.latitude AND p.latitude < c.max_x AND c.min_y < p.longitude AND p.longitude < c.max_y
WHERE p.id IN (SELECT id FROM call_cards) GROUP BY c.cell_id
"""

CELL_VICTIM_COUNTS_SQL = f"""
WITH {R.CELLS}, {R.POINTS},
v AS (SELECT cardid, count(*) AS n FROM card_victims GROUP BY cardid)
SELECT c.cell_id, count(DISTINCT p.id) AS n_cards, CAST(sum(v.n) AS BIGINT) AS n_victims
FROM pts p JOIN v ON v.cardid = p.id JOIN cells c
  ON c.min_x < p.latitude AND p.latitude < c.max_x AND c.min_y < p.longitude AND p.longitude < c.max_y
WHERE p.id IN (SELECT id FROM call_cards) GROUP BY c.cell_id
"""

LAYER_EXTENT_SQL = """
SELECT min(latitude) AS min_x, max(latitude) AS max_x, min(longitude) AS min_y, max(longitude) AS max_y,
       count(*) AS n_points
FROM card_coordinates WHERE isfinite(latitude) AND isfinite(longitude)
"""

CITY_POINT_EXTENT_SQL = """
SELECT min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y, count(*) AS n_points
FROM city_points WHERE isfinite(x) AND isfinite(y)
"""

LAYER_ROW_COUNTS_SQL = f"""
WITH {R.CELLS}, {R.POINTS}
SELECT 'call_cards' AS layer, count(*) AS n_rows FROM call_cards
UNION ALL SELECT 'card_coordinates', count(*) FROM card_coordinates
UNION ALL SELECT 'planning_grid', count(*) FROM planning_grid
UNION ALL SELECT 'district_shapes', count(*) FROM district_shapes
UNION ALL SELECT 'city_points', count(*) FROM city_points
UNION ALL SELECT 'incident_export', count(*) FROM incident_export
UNION ALL SELECT 'cell_join_within', count(*) FROM pts p JOIN cells c
  ON c.min_x < p.latitude AND p.latitude < c.max_x AND c.min_y < p.longitude AND p.longitude < c.max_y
"""

_CITY_EXTENT = "ext AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM city_points)"

EQUAL_GRID_CELLS_SQL = f"""
WITH {_CITY_EXTENT}, {_equal_edges('ext', 'x0', 'x1', 'xs')}, {_equal_edges('ext', 'y0', 'y1', 'ys')}
SELECT CAST(xs.i * {GRID_SIDE} + ys.i AS BIGINT) AS cell_id, CAST(xs.i AS INT) AS ix, CAST(ys.i AS INT) AS iy,
       xs.lo AS min_x, xs.hi AS max_x, ys.lo AS min_y, ys.hi AS max_y
FROM xs, ys
"""

POINT_CELL_ASSIGNMENT_SQL = f"""
WITH {_CITY_EXTENT}, {_equal_edges('ext', 'x0', 'x1', 'xs')}, {_equal_edges('ext', 'y0', 'y1', 'ys')}
SELECT p.point_id, CAST(xs.i * {GRID_SIDE} + ys.i AS BIGINT) AS cell_id, CAST(xs.i AS INT) AS ix, CAST(ys.i AS INT) AS iy
FROM city_points p
JOIN xs ON p.x >= xs.lo AND (p.x < xs.hi OR (xs.i = {GRID_SIDE - 1} AND p.x <= xs.hi))
JOIN ys ON p.y >= ys.lo AND (p.y < ys.hi OR (ys.i = {GRID_SIDE - 1} AND p.y <= ys.hi))
"""

_POSITION_GRID = f"""
WITH {R.TYPED_POSITIONS},
ext AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM pos),
{_equal_edges('ext', 'x0', 'x1', 'xs')}, {_equal_edges('ext', 'y0', 'y1', 'ys')},
grid AS (SELECT CAST(xs.i * {GRID_SIDE} + ys.i AS BIGINT) AS cell_id,
                xs.lo AS min_x, xs.hi AS max_x, ys.lo AS min_y, ys.hi AS max_y FROM xs, ys)"""

GRID_OCCUPANCY_SQL = _POSITION_GRID + """
SELECT g.cell_id, g.min_x, g.max_x, g.min_y, g.max_y, count(*) AS n_positions
FROM pos p JOIN grid g ON g.min_x <= p.x AND p.x <= g.max_x AND g.min_y <= p.y AND p.y <= g.max_y
GROUP BY ALL
"""

GRID_CSV_EXPORT_SQL = _POSITION_GRID + """
SELECT min_x AS "minX", max_x AS "maxX", min_y AS "minY", max_y AS "maxY" FROM grid
"""

# Even-odd crossings of a ray towards +x, half-open in y, and an exact on-edge test.
_BOWTIE_EDGES = """
edges AS (
  SELECT cell_id, min_x, max_x, min_y, max_y, e.* FROM grid, (VALUES (0), (1), (2), (3)) AS k(k),
  LATERAL (SELECT CASE k WHEN 0 THEN min_x WHEN 1 THEN max_x WHEN 2 THEN min_x ELSE max_x END AS x1,
                  CASE k WHEN 0 THEN min_y WHEN 1 THEN min_y WHEN 2 THEN max_y ELSE max_y END AS y1,
                  CASE k WHEN 0 THEN max_x WHEN 1 THEN min_x WHEN 2 THEN max_x ELSE min_x END AS x2,
                  CASE k WHEN 0 THEN min_y WHEN 1 THEN max_y WHEN 2 THEN max_y ELSE min_y END AS y2) AS e)"""

BOWTIE_CELL_JOIN_SQL = _POSITION_GRID + "," + _BOWTIE_EDGES + """
SELECT e.cell_id, p.call_id, p.x, p.y
FROM pos p JOIN edges e ON e.min_x <= p.x AND p.x <= e.max_x AND e.min_y <= p.y AND p.y <= e.max_y
GROUP BY e.cell_id, p.call_id, p.x, p.y
HAVING bool_or((x2 - x1) * (p.y - y1) - (y2 - y1) * (p.x - x1) = 0
               AND least(x1, x2) <= p.x AND p.x <= greatest(x1, x2)
               AND least(y1, y2) <= p.y AND p.y <= greatest(y1, y2))
    OR sum(CASE WHEN (y1 > p.y) <> (y2 > p.y)
                 AND p.x < x1 + (p.y - y1) * (x2 - x1) / (y2 - y1) THEN 1 ELSE 0 END) % 2 = 1
"""

DAILY_COUNTS_IN_DERIVED_GRID_SQL = f"""
WITH {R.CURRENT_CARDS},
rows AS (SELECT g.latitude AS x, g.longitude AS y, c.createddatetime FROM card_coordinates g JOIN cur c ON g.id = c.id
         WHERE isfinite(g.latitude) AND isfinite(g.longitude)),
ext AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM rows),
{_equal_edges('ext', 'x0', 'x1', 'xs')}, {_equal_edges('ext', 'y0', 'y1', 'ys')}
SELECT CAST(count(*) AS DOUBLE) AS count, {R.local_date('r.createddatetime')} AS createddatetime
FROM rows r JOIN xs ON xs.lo < r.x AND r.x < xs.hi JOIN ys ON ys.lo < r.y AND r.y < ys.hi
GROUP BY 2
"""

CELL_HOTSPOTS_SQL = f"""
WITH {R.CELLS},
x AS (SELECT c.*, coalesce(k.n_cards, 0) AS n_cards FROM cells c LEFT JOIN ({CELL_INCIDENT_COUNTS_SQL}) k USING (cell_id)),
t AS (SELECT count(*) AS n, avg(n_cards) AS m, sqrt(sum(n_cards * n_cards) / count(*) - avg(n_cards) ** 2) AS s FROM x),
g AS (SELECT a.cell_id, a.n_cards, sum(b.n_cards) AS near, count(*) AS w
      FROM x a JOIN x b ON a.min_x <= b.max_x AND b.min_x <= a.max_x AND a.min_y <= b.max_y AND b.min_y <= a.max_y
      GROUP BY ALL)
SELECT cell_id, n_cards, (near - w * m) / nullif(s * sqrt((n * w - w * w) / (n - 1)), 0) AS z FROM g, t
"""
