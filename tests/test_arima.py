"""Series fitting: known coefficients are recovered, the CSS minimum is found, forecasts follow the recursion."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellcast.operators import arima_orders
from cellcast.operators.series import to_series


def simulate(c, phi, theta, n, seed):
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n + 100)
    y = np.zeros(n + 100)
    for t in range(1, n + 100):
        y[t] = c + phi * y[t - 1] + e[t] + theta * e[t - 1]
    return y[100:]


def test_short_series_autofit_is_finite(spark):
    df = spark.createDataFrame([(dt.date(2018, 1, i + 1), float(v)) for i, v in enumerate([6, 7, 8, 6, 8])],
                               "day date, value double")
    out = arima_orders.auto_arima(to_series(df, []), [], 1).collect()
    assert len(out) == 1 and np.isfinite(out[0]["forecast"])


def test_autofit_picks_differencing_for_a_random_walk():
    rng = np.random.default_rng(2)
    assert arima_orders.choose_order(np.cumsum(rng.normal(size=400)) + 50)[0] == 1
    assert arima_orders.choose_order(rng.normal(size=400))[0] == 0


def test_autofit_finds_autoregression():
    d, model, _ = arima_orders.choose_order(simulate(2.0, 0.7, 0.0, 600, seed=11))
    assert d == 0 and len(model.ar) >= 1 and abs(model.ar[0] - 0.7) < 0.1


@pytest.mark.parametrize("days", [1, 2, 5, 9, 40, 300])
def test_autofit_ignores_the_unit_and_beats_a_constant(days):
    for seed in range(8):
        y = np.random.default_rng(seed).poisson(4.0, size=days).astype(float)
        d, model, _ = arima_orders.choose_order(y)
        e_d, scaled, _ = arima_orders.choose_order(1000 * y)
        assert (d, len(model.ar), len(model.ma)) == (e_d, len(scaled.ar), len(scaled.ma))
        z = np.diff(y, d)
        e, used = arima_orders.residuals(z, model), z[len(model.ar):]
        assert e @ e <= ((used - used.mean()) ** 2).sum() * (1 + 1e-9) + 1e-12
        assert np.isfinite(arima_orders.continue_series(y, d, model, 3)).all()


def test_chosen_orders():
    y = simulate(2.0, 0.5, 0.4, 300, seed=4)
    slope, constant = np.polyfit(y[:-1], y[1:], 1)
    ar1 = arima_orders.fit_order(y, 1, 0)
    assert ar1.ar[0] == pytest.approx(slope) and ar1.c == pytest.approx(constant)
    ma1 = arima_orders.fit_order(y, 0, 1)
    least = min((arima_orders.residuals(y, arima_orders.Model(c, np.zeros(0), np.array([m]))) ** 2).sum()
                for m in np.linspace(-0.99, 0.99, 67) for c in np.linspace(y.mean() - 0.2, y.mean() + 0.2, 9))
    assert (arima_orders.residuals(y, ma1) ** 2).sum() <= least
    larger = arima_orders.residuals(y, arima_orders.fit_order(y, 2, 2))
    assert larger[2:] @ larger[2:] <= (arima_orders.residuals(y, arima_orders.fit_order(y, 1, 1))[2:] ** 2).sum() * 1.01
    # A straight line, differenced once, goes on as it was.
    line = np.arange(20.0)
    assert arima_orders.continue_series(line, 1, arima_orders.fit_order(np.diff(line), 0, 1), 3).tolist() == [20, 21, 22]
