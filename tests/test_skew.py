"""A third of all rows at one location: joins stay exact."""

import numpy as np
from pyspark.sql import functions as F

from cellcast.operators.spatial_join import polygon_join, rect_join


def inside(px, py, ring):
    odd = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
            odd = not odd
    return odd


def test_hot_location_in_polygon_and_rectangle_joins(spark):
    rng = np.random.default_rng(4)
    n = 6000
    xs, ys = rng.uniform(0, 10, n), rng.uniform(0, 10, n)
    xs[: n // 3], ys[: n // 3] = 3.3, 4.4  # the hot location
    pts = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(zip(xs, ys))],
                                "pid long, x double, y double")
    # Made-up zones: a concave arrow and a square with a hole.
    arrow = [(0.0, 0.0), (6.0, 0.0), (3.0, 3.5), (6.0, 7.0), (0.0, 7.0), (0.0, 0.0)]
    square = [(2.0, 2.0), (9.0, 2.0), (9.0, 9.0), (2.0, 9.0), (2.0, 2.0)]
    hole = [(3.0, 4.0), (4.0, 4.0), (4.0, 5.0), (3.0, 5.0), (3.0, 4.0)]
    shapes = spark.createDataFrame(
        [(1, [[[{"x": x, "y": y} for x, y in arrow]]]),
         (2, [[[{"x": x, "y": y} for x, y in square], [{"x": x, "y": y} for x, y in hole]]])],
        "zone int, parts array<array<array<struct<x:double,y:double>>>>")
    got = sorted(tuple(r) for r in polygon_join(pts, shapes, "zone").select("pid", "zone").collect())
    want = sorted([(i, 1) for i in range(n) if inside(xs[i], ys[i], arrow)]
                  + [(i, 2) for i in range(n) if inside(xs[i], ys[i], square) and not inside(xs[i], ys[i], hole)])
    assert got == want
    # Without the broadcast the bands shuffle on the band key; the result is the same.
    shuffled = polygon_join(pts, shapes, "zone", broadcast_bytes=0).select("pid", "zone").collect()
    assert sorted(tuple(r) for r in shuffled) == want
    cells = spark.createDataFrame([(k, float(k), float(k + 1), 0.0, 10.0) for k in range(10)],
                                  "cell_id long, min_x double, max_x double, min_y double, max_y double")
    assert sorted(tuple(r) for r in rect_join(pts, cells, broadcast_rows=0).select("pid", "cell_id").collect()) == \
        sorted(tuple(r) for r in rect_join(pts, cells).select("pid", "cell_id").collect())
    counts = {r["cell_id"]: r["n"] for r in rect_join(pts, cells).groupBy("cell_id").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert counts[3] == sum(1 for x, y in zip(xs, ys) if 3 < x < 4 and 0 < y < 10)
    assert sum(counts.values()) == sum(1 for x, y in zip(xs, ys) if x % 1 != 0 and 0 < y < 10)
