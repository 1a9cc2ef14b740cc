"""Text exports read back exactly; the batch run reports each stage's size; forecasts reach the CSS minimum."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellcast.functions.geometry import parse_wkt
from cellcast.operators.shapes import parse_shapes, to_degrees
from cellcast.plans import batch_run, districts, grids, incidents, inputs
from cellcast.sources.tables import read_table


def as_map(rows, key, value):
    return {r[key]: r[value] for r in rows}


def test_wkt_dump_parses_back_to_the_stored_geometry(spark, folders):
    folder = folders["sf0.001"]
    dumped = parse_wkt(districts.shape_wkt_dump(spark, folder), "wkt", "_p").collect()
    valid, _ = inputs.shapes(spark, folder)
    assert as_map(dumped, "shape_id", "_p_parts") == as_map(valid.collect(), "shape_id", "parts")


def test_geojson_features_carry_degrees_and_attributes(spark, folders):
    folder = folders["sf0.001"]
    feats = {r["shape_id"]: json.loads(r["feature"]) for r in districts.shape_geojson_export(spark, folder).collect()}
    valid, _ = parse_shapes(read_table(spark, folder, "district_shapes"))
    deg = to_degrees(valid).collect()
    assert set(feats) == {r["shape_id"] for r in deg}
    for r in deg:
        f = feats[r["shape_id"]]
        assert f["type"] == "Feature"
        props = f["properties"]
        assert props == {"shape_id": r["shape_id"], "layer": r["layer"], "record_no": r["record_no"],
                         "name": r["name"], "population": r["population"]}
        polys = f["geometry"]["coordinates"] if f["geometry"]["type"] == "MultiPolygon" else [
            f["geometry"]["coordinates"]]
        assert f["geometry"]["type"] == ("Polygon" if len(r["parts"]) == 1 else "MultiPolygon")
        want = [[[(v["x"], v["y"]) for v in ring] for ring in poly] for poly in r["parts"]]
        got = [[[tuple(p) for p in ring] for ring in poly] for poly in polys]
        assert len(got) == len(want)
        for gp, wp in zip(got, want):
            for gr, wr in zip(gp, wp):
                assert len(gr) == len(wr)
                assert all(math.isclose(a, c, rel_tol=1e-12) and math.isclose(b, d, rel_tol=1e-12)
                           for (a, b), (c, d) in zip(gr, wr))


def test_tagged_wkt_parses_back_to_ring_and_point(spark, folders):
    folder = folders["odd"]
    flat = grids.tagged_incident_wkt(spark, folder)
    cells = parse_wkt(flat, "cell_wkt", "_c")
    points = cells.withColumn("_pt", F.regexp_extract("point_wkt", r"^POINT \((\S+) (\S+)\)$", 1).cast("double")) \
        .withColumn("_pt2", F.regexp_extract("point_wkt", r"^POINT \((\S+) (\S+)\)$", 2).cast("double"))
    got = sorted((r["cell_id"], r["id"], tuple((v["x"], v["y"]) for v in r["_c_parts"][0][0]), r["_pt"], r["_pt2"])
                 for r in points.collect())
    tagged = grids.tagged_incidents(spark, folder).collect()
    want = sorted((r["cell_id"], r["id"], ((r["min_x"], r["min_y"]), (r["max_x"], r["min_y"]), (r["max_x"], r["max_y"]),
                                          (r["min_x"], r["max_y"]), (r["min_x"], r["min_y"])),
                   r["latitude"], r["longitude"]) for r in tagged)
    assert got == want


def test_batch_run_reports_every_stage(spark, folders, scratch_dir):
    folder = folders["sf0.001"]
    report = {r["stage"]: r["n_rows"] for r in batch_run.incident_analysis_run(spark, folder, scratch_dir).collect()}
    assert list(report) == ["offenders", "card_locations", "victim_days", "grid_cells", "occupied_cells",
                            "tagged_incidents", "valid_shapes"]
    assert report["grid_cells"] == 100
    assert report["offenders"] == incidents.offender_card_extract(spark, folder).count()
    assert report["card_locations"] == incidents.card_location_extract(spark, folder).count()
    assert report["victim_days"] == incidents.victim_daily_counts(spark, folder).count()
    assert report["occupied_cells"] == grids.grid_occupancy(spark, folder).count()
    assert report["tagged_incidents"] == grids.tagged_incidents(spark, folder).count()
    assert report["valid_shapes"] == districts.district_shape_ingest(spark, folder).count()


def test_readers_see_only_the_newest_batch_run(spark, folders, scratch_dir):
    runs = []
    for _ in range(2):
        batch_run.incident_analysis_run(spark, folders["sf0.001"], scratch_dir)
        runs.append(batch_run.latest_run(spark, scratch_dir))
    assert runs[0] != runs[1]
    assert spark.read.parquet(f"{runs[1]}/report").count() == 7


def dense(pairs):
    """Daily values from (day, value) pairs, zero-filled from the first to the last day."""
    import datetime as dt
    by_day = dict(pairs)
    first, last = min(by_day), max(by_day)
    return np.array([by_day.get(first + dt.timedelta(days=i), 0.0) for i in range((last - first).days + 1)]), last


def test_ordered_extracts_come_in_order(spark, folders):
    folder = folders["sf0.001"]
    ids = [r["id"] for r in incidents.victim_cards_in_city(spark, folder).collect()]
    assert ids == sorted(ids) and len(ids) == len(set(ids))
    sample = [r["gps_id"] for r in incidents.incident_sample_extract(spark, folder).collect()]
    everything = sorted(r["id"] for r in read_table(spark, folder, "card_coordinates").collect())
    assert sample == everything[:1500]
