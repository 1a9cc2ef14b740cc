"""The files that jobs leave for others: quarantines, the grid and the count tables."""

import glob
import os

from cellcast.plans import districts, grids, inputs
from cellcast.session import shared_dir
from cellcast.sources.tables import read_table

INCIDENT_COLUMNS = "latitude string, longitude string, id string, addresstext string, createddatetime string"


def newest(spark, job):
    folder = shared_dir(spark).removeprefix("file:")
    return max(glob.glob(os.path.join(folder, "cellcast-runs", job, "*")), key=os.path.getmtime)


def test_grid_file_has_a_header_and_all_cells(spark, folders):
    grids.grid_occupancy(spark, folders["sf0.001"])
    parts = glob.glob(os.path.join(newest(spark, "grid_occupancy"), "grid", "*.csv"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as file:
        lines = file.read().splitlines()
    assert lines[0] == "minX,maxX,minY,maxY"
    assert len(set(lines[1:])) == len(lines) - 1 == 100


def test_broken_shapes_are_set_aside(spark, folders):
    valid = districts.district_shape_ingest(spark, folders["sf0.001"])
    kept = spark.read.parquet(os.path.join(newest(spark, "district_shape_ingest"), "quarantine"))
    layer = read_table(spark, folders["sf0.001"], inputs.DISTRICT_SHAPES)
    assert kept.count() >= 3
    assert {r["shape_id"] for r in valid.collect()} | {r["shape_id"] for r in kept.collect()} == {
        r["shape_id"] for r in layer.collect()}
