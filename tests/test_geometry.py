"""Hand-sized geometry cases, join laws and plan shapes."""

import contextlib
import io
import itertools
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellcast.functions.geometry import corner_ring, parse_wkt, parts_wkt, self_crossing
from cellcast.operators.grid import Extent, assign_cells, cells_touching, equal_grid, ordinal
from cellcast.operators.spatial_join import chunk_points, group_points, polygon_join, rect_join

CELLS = [(0, 0.0, 4.0, 0.0, 4.0), (1, 4.0, 8.0, 0.0, 4.0)]
# (point, cells strictly holding it, cells touching it, bow-tie cells touching it)
CASES = [
    ((2.0, 1.0), [0], [0], [0]),
    ((1.0, 2.0), [0], [0], []),
    ((2.0, 2.0), [0], [0], [0]),
    ((4.0, 2.0), [], [0, 1], []),
    ((0.0, 0.0), [], [0], [0]),
    ((9.0, 9.0), [], [], []),
    ((None, 1.0), [], [], []),
]


@pytest.fixture(scope="module")
def cells(spark):
    return spark.createDataFrame(CELLS, "cell_id long, min_x double, max_x double, min_y double, max_y double")


@pytest.fixture(scope="module")
def points(spark):
    return spark.createDataFrame([(i, p[0], p[1]) for i, (p, *_) in enumerate(CASES)], "pid int, x double, y double")


def pairs(df):
    return sorted((r["pid"], r["cell_id"]) for r in df.select("pid", "cell_id").collect())


def expected(k):
    return sorted((i, c) for i, case in enumerate(CASES) for c in case[k])


def test_hand_cases_rectangles(cells, points):
    assert pairs(rect_join(points, cells, boundary=False)) == expected(1)
    assert pairs(rect_join(points, cells, boundary=True)) == expected(2)


def test_hand_cases_bowties(cells, points):
    rings = cells.select("cell_id", F.array(F.array(corner_ring("min_x", "min_y", "max_x", "max_y"))).alias("parts"))
    assert pairs(polygon_join(points, rings, "cell_id", boundary=True)) == expected(3)
    flags = rings.select(self_crossing(F.col("parts")[0][0]).alias("s")).collect()
    assert all(r["s"] for r in flags)


def test_wkt_validation_and_round_trip(spark):
    # Made-up geometries: valid, empty, unclosed, garbage, self-crossing, multi-part with a hole.
    rows = [(1, "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))"), (2, "POLYGON EMPTY"), (3, "POLYGON ((0 0, 4 0, 4 4, 0 4))"),
            (4, "POLYGON ((0 0, a b, 1 1, 0 0))"), (5, "POLYGON ((0 0, 4 0, 0 4, 4 4, 0 0))"), (6, None),
            (7, "MULTIPOLYGON (((0 0, 9 0, 9 9, 0 0), (1 1, 2 1, 2 2, 1 1)), ((20 20, 21 20, 21 21, 20 20)))")]
    df = parse_wkt(spark.createDataFrame(rows, "k int, wkt string"), "wkt", "_g")
    got = {r["k"]: r["_g_reason"] for r in df.collect()}
    assert got == {1: None, 2: "empty", 3: "unclosed", 4: "unparsable", 5: None, 6: "null", 7: None}
    again = df.where(F.col("_g_reason").isNull()).select("k", parts_wkt("_g_parts").alias("w"))
    back = parse_wkt(again, "w", "_h").select("k", "_h_parts").collect()
    orig = {r["k"]: r["_g_parts"] for r in df.where(F.col("_g_reason").isNull()).collect()}
    assert {r["k"]: r["_h_parts"] for r in back} == orig


@settings(max_examples=15, deadline=None)
@given(tile=st.sampled_from([0.5, 1.0, 3.0, 7.5, 100.0]))
def test_tile_size_never_changes_the_join(spark, cells, points, tile):
    assert pairs(rect_join(points, cells, boundary=True, tile=tile)) == expected(2)
    assert pairs(rect_join(points, cells, boundary=False, tile=tile)) == expected(1)


@settings(max_examples=10, deadline=None)
@given(xs=st.lists(st.floats(-50, 50, allow_nan=False), min_size=1, max_size=40))
def test_every_point_of_the_extent_gets_one_cell(spark, xs):
    df = spark.createDataFrame([(i, x, x / 3.0) for i, x in enumerate(xs)], "pid int, x double, y double")
    ext = Extent(min(xs), max(xs), min(xs) / 3.0, max(xs) / 3.0, len(xs))
    a = assign_cells(df, "x", "y", ext, 10, 10).collect()
    assert all(r["cell_id"] is not None for r in a)
    grid = {r["cell_id"]: r for r in equal_grid(spark, ext, 10, 10).collect()}
    for r in a:
        g = grid[r["cell_id"]]
        assert g["min_x"] <= r["x"] <= g["max_x"] and g["min_y"] <= r["y"] <= g["max_y"]
    touching = cells_touching(df, "x", "y", ext, 10, 10).select("pid", "cell_id").collect()
    for r in touching:
        g = grid[r["cell_id"]]
        x, y = xs[r["pid"]], xs[r["pid"]] / 3.0
        assert g["min_x"] <= x <= g["max_x"] and g["min_y"] <= y <= g["max_y"]


def test_ordinal_counts_through_sorted_ranges(spark):
    # Two thirds of the rows share one key.
    df = spark.range(6000).select(F.when(F.col("id") % 3 == 0, F.col("id") * 7919 % 6007).otherwise(50).cast("double").alias("a"),
                                  F.lit("x").alias("place"))
    found = sorted(ordinal(df.repartition(5), ["a"], "n").collect(), key=lambda r: r.n)
    assert [r.n for r in found] == list(range(6000))
    assert [r.a for r in found] == sorted(r.a for r in df.collect())
    assert ordinal(df.limit(0), ["a"], "n").collect() == []


@pytest.mark.parametrize("distinct", [True, False])
def test_chunks_joined_are_the_grouped_points(spark, distinct):
    rows = [(i % 3 if i % 4 else 9, float(i % 50), i % 7) for i in range(900)] + [(None, 1.0, 1)] * 3
    pairs = spark.createDataFrame(rows, "cell long, x double, id long")
    whole = {r.cell: (r.points, r.n_points) for r in group_points(pairs, "cell", ["x", "id"], distinct).collect()}
    joined = {}
    for r in sorted(chunk_points(pairs, "cell", ["x", "id"], distinct, size=7).collect(), key=lambda r: r.chunk):
        assert r.n_points == len(r.points) <= 7 and len(joined.get(r.cell, [])) == 7 * r.chunk
        joined.setdefault(r.cell, []).extend(r.points)
    assert {k: (v, len(v)) for k, v in joined.items()} == whole


def test_points_in_stars_equal_the_even_odd_rule(spark):
    """Spiky polygons of very different sizes, with holes; points also on vertices, edges and whole numbers."""
    rng = random.Random(8)

    def star(cx, cy, size, n):
        ring = []
        for k in range(n):
            r, a = size * rng.uniform(0.3, 1), 2 * math.pi * k / n
            ring.append((round(cx + r * math.cos(a), 3), round(cy + r * math.sin(a), 3)))
        return ring + ring[:1]
    shapes = [(i, [[star(*c, size, n), star(*c, size / 5, 7)]]) for i, (c, size, n) in enumerate(
        [((0, 0), 100, 40), ((-30, 20), 30, 3), ((5, 5), 0.5, 9), ((60, -40), 3, 200), ((0, 0), 99, 5), ((-64, -64), 1, 4)])]
    shapes.append((9, [[star(-20, -20, 8, 6)], [star(-14, -20, 8, 6)]]))
    places = [(rng.uniform(-110, 110), rng.uniform(-110, 110)) for _ in range(1500)]
    places += [(float(rng.randrange(-70, 70)), float(rng.randrange(-70, 70))) for _ in range(300)]
    for _, parts in shapes:
        for ring in itertools.chain(*parts):
            places += ring[:5] + [(x + rng.uniform(-1, 1), y + rng.uniform(-1, 1)) for x, y in ring[:8]]

    def odd(x, y, ring):
        return sum((b > y) != (d > y) and x < a + (y - b) * (c - a) / (d - b) for (a, b), (c, d) in zip(ring, ring[1:])) % 2 == 1

    def on_edge(x, y, ring):
        return any((c - a) * (y - b) == (d - b) * (x - a) and min(a, c) <= x <= max(a, c) and min(b, d) <= y <= max(b, d)
                   for (a, b), (c, d) in zip(ring, ring[1:]))

    def within(x, y, parts, boundary):
        for shell, *holes in parts:
            if any(on_edge(x, y, r) for r in (shell, *holes)):
                if boundary:
                    return True
            elif odd(x, y, shell) and not any(odd(x, y, h) for h in holes):
                return True
        return False
    layer = spark.createDataFrame([(i, [[[{"x": float(x), "y": float(y)} for x, y in r] for r in p] for p in parts]) for i, parts in shapes],
                                  "shape long, parts array<array<array<struct<x:double,y:double>>>>")
    points = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(places)], "id long, x double, y double")
    for boundary in (False, True):
        found = sorted((r.id, r.shape) for r in polygon_join(points, layer, "shape", boundary=boundary).collect())
        assert found == [(i, s) for i, (x, y) in enumerate(places) for s, parts in shapes if within(x, y, parts, boundary)]


def test_spatial_joins_plan_as_equi_joins(spark, cells, points, scratch_dir):
    cells.write.parquet(f"{scratch_dir}/cells")
    points.write.parquet(f"{scratch_dir}/points")
    c, p = spark.read.parquet(f"{scratch_dir}/cells"), spark.read.parquet(f"{scratch_dir}/points")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            rect_join(p, c, boundary=True, broadcast_rows=0).explain()
        plan = out.getvalue()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "NestedLoop" not in plan and "Cartesian" not in plan and "Python" not in plan


def test_polygons_from_vertices_close_rings_and_keep_order(spark):
    from cellcast.operators.shapes import polygons_from_vertices
    # Made-up vertices: an open square in shuffled row order, and a closed triangle.
    rows = [(1, 2, 4.0, 4.0), (1, 0, 0.0, 0.0), (1, 3, 0.0, 4.0), (1, 1, 4.0, 0.0),
            (2, 0, 0.0, 0.0), (2, 1, 1.0, 0.0), (2, 2, 0.0, 1.0), (2, 3, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "k int, seq int, x double, y double")
    got = {r["k"]: [[[(v["x"], v["y"]) for v in ring] for ring in poly] for poly in r["parts"]]
           for r in polygons_from_vertices(df, "k").collect()}
    assert got[1] == [[[(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)]]]
    assert got[2] == [[[(0.0, 0.0), (1.0, 0.0), (0.0, 1.0), (0.0, 0.0)]]]


def test_polygon_join_shuffles_locations_once(spark, capsys):
    square = [[[(0.0, 0.0), (0.0, 4.0), (4.0, 4.0), (4.0, 0.0), (0.0, 0.0)]]]
    layer = spark.createDataFrame([(1, square)], "shape long, parts array<array<array<struct<x:double,y:double>>>>")
    points = spark.createDataFrame([(1, 1.0, 1.0), (2, 4.0, 2.0), (3, 5.0, 5.0), (4, None, 1.0), (5, 1.0, float("nan")),
                                    (None, 1.0, 1.0), (1, 1.0, 1.0)], "id long, x double, y double")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = polygon_join(points, layer, "shape", boundary=True)
        capsys.readouterr()
        found.explain()
        plan = capsys.readouterr().out
        assert sorted((r.id or 0, r.shape) for r in found.collect()) == [(0, 1), (1, 1), (1, 1), (2, 1)]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum("ReusedExchange" in line and "_px" in line for line in plan.splitlines()) == 1
