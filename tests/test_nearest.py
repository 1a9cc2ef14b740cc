"""The nearest landmarks equal those of a search over all of them."""

import numpy as np
import pytest

from cellcast.operators.nearest import nearest_landmarks


def metres(lat1, lon1, lat2, lon2):
    lat1, lon1, lat2, lon2 = map(np.radians, (lat1, lon1, lat2, lon2))
    h = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6378137.0 * np.arcsin(np.sqrt(h))


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_nearest_of_clustered_landmarks(spark, broadcast_rows):
    rng = np.random.default_rng(3)
    # A dense cluster, a wide spread over the date line and both poles, and two landmarks at one position.
    marks = [(i, "abc"[i % 3], float(x), float(y)) for i, (x, y) in enumerate(np.vstack([
        rng.normal([49, 55.8], 1e-3, (80, 2)), rng.uniform([-180, -90], [180, 90], (60, 2)), [[179.9, 10.0]] * 6]))]
    odd = [(900, None, 49.0, 55.8), (901, "a", None, 55.8), (902, "a", float("nan"), 55.8)]
    places = [(0.0, 0.0), (55.8, 49.0), (-179.9, 10.0), (12.0, 90.0), (49.0, 55.8), (49.0, 55.8),
              *map(tuple, rng.normal([49, 55.8], 2e-3, (40, 2)).tolist())]
    found = nearest_landmarks(
        spark.createDataFrame([*places, (None, 1.0), (1.0, float("inf"))], "x double, y double"),
        spark.createDataFrame(marks + odd, "point_id long, kind string, x double, y double"),
        cell_landmarks=2, broadcast_rows=broadcast_rows).collect()
    got = {(r["x"], r["y"], r["kind"]): (r["point_id"], r["distance_m"]) for r in found}
    assert len(found) == len(got) == 3 * len(set(places))
    for (x, y, kind), (mark, distance) in got.items():
        best = min((metres(y, x, m[3], m[2]), m[0]) for m in marks if m[1] == kind)
        assert mark == best[1] and distance == pytest.approx(best[0], rel=1e-9, abs=1e-6)


def test_no_landmarks(spark):
    places = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert nearest_landmarks(places, spark.createDataFrame([], "point_id long, kind string, x double, y double")).count() == 0
