"""ARIMA models of any order (p, d, q) with a constant, for many series at once.

With ``z`` the series differenced ``d`` times, residuals are
``e_t = z_t - c - sum(ar_i * z_(t-i)) - sum(ma_j * e_(t-j))`` from the first
``t`` that has all its ``z``; earlier ones are 0.  ``fit_order`` minimises their
sum of squares for a chosen order, ``choose_order`` picks the order by AIC over
the same days for every candidate, so the choice doesn't depend on the unit of
the counts.  Differencing follows a KPSS test, after Hyndman and Khandakar (JSS
2008), and candidates are estimated after Hannan and Rissanen (Biometrika 1982).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.executors import ship_by_value
from cellcast.operators.arima import BOUND, fit_arma11_batch, key_schema, profile_css, spread

ship_by_value(__name__)

# KPSS level-stationarity critical value at 5% (Kwiatkowski et al. 1992).
KPSS_CRITICAL_5PCT = 0.463


class Model(NamedTuple):
    """Constant, autoregressive and moving-average coefficients of the differenced series."""

    c: float
    ar: np.ndarray
    ma: np.ndarray


def residuals(z: np.ndarray, model: Model) -> np.ndarray:
    """Residuals of every day; 0 before the first day with all its earlier values."""
    p = len(model.ar)
    e = np.zeros(len(z))
    e[p:] = z[p:] - model.c
    for i, a in enumerate(model.ar, start=1):
        e[p:] -= a * z[p - i:len(z) - i]
    if not len(model.ma):
        return e
    # Plain numbers: each day needs the ones before it, too few for an array.
    ma, found = list(enumerate(model.ma.tolist(), start=1)), e.tolist()
    for t in range(p, len(z)):
        found[t] -= sum([m * found[t - j] for j, m in ma if j <= t])
    return np.array(found)


def lags(x: np.ndarray, count: int, start: int) -> np.ndarray:
    """Columns of ``x`` 1 to ``count`` days earlier, for the days from ``start``."""
    return np.column_stack([np.empty((len(x) - start, 0)), *[x[start - k:len(x) - k] for k in range(1, count + 1)]])


def _regress(x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Least squares with a constant; of equal minima the one with the smallest coefficients."""
    centre = x.mean(axis=0)
    found = np.linalg.lstsq(x - centre, y - y.mean(), rcond=None)[0]
    return float(y.mean() - centre @ found), found


def stable(coefficients: np.ndarray) -> bool:
    """Whether ``x^n - a_1 x^(n-1) - ...`` has all roots inside the unit circle."""
    return not len(coefficients) or bool(np.all(np.abs(np.roots(np.r_[1, -coefficients])) < 1))


def fit_order(z: np.ndarray, p: int, q: int) -> Model:
    """The model of order (p, q) with the smallest sum of squared residuals.

    A single coefficient stays below 1 in size.  Orders beyond ARMA(1, 1) with a
    moving average start from a regression and improve by damped Gauss-Newton steps.
    """
    if np.ptp(z) == 0:
        return Model(float(z[0]), np.zeros(p), np.zeros(q))
    if q == 0:
        c, ar = _regress(lags(z, p, p), z[p:])
        if p == 1 and abs(ar[0]) > BOUND:
            ar = np.clip(ar, -BOUND, BOUND)
            c = float((z[1:] - ar[0] * z[:-1]).mean())
        return Model(c, ar, np.zeros(0))
    if (p, q) == (1, 1):
        c, phi, theta, _ = fit_arma11_batch(z[None, :])
        return Model(float(c[0]), phi, theta)
    if (p, q) == (0, 1):
        return _fit_ma1(z)
    return _improve(z, _start(z, p, q, *long_residuals(z)))


def _fit_ma1(z: np.ndarray) -> Model:
    """Scan the coefficient, then narrow down around the best few points."""
    # A day of 0 in front, which no coefficient reaches, makes the first real day count.
    y = np.r_[0.0, z][None, :]
    at = np.sin(np.linspace(-np.pi / 2, np.pi / 2, 801)) * BOUND
    step = 0.005
    for _ in range(12):
        c, css = profile_css(y, np.zeros((1, at.size)), at[None, :])
        best = at[np.argsort(css[0], kind="stable")[:5]]
        found = best[0], c[0, np.argmin(css[0])]
        at = np.unique(np.clip(best[:, None] + np.linspace(-step, step, 21), -BOUND, BOUND))
        step /= 8
    return Model(float(found[1]), np.zeros(0), np.array([found[0]]))


def long_residuals(z: np.ndarray) -> tuple[np.ndarray, int]:
    """Residuals of an autoregression long enough for any model, and its length."""
    long = max(min(int(np.ceil(np.log(len(z)) ** 2)), len(z) // 3), 1)
    c, ar = _regress(lags(z, long, long), z[long:])
    return residuals(z, Model(c, ar, np.zeros(0))), long


def _start(z: np.ndarray, p: int, q: int, rough: np.ndarray, long: int) -> Model:
    """Regression on earlier days and on the residuals of a long autoregression."""
    first = max(p, long + q)
    c, found = _regress(np.column_stack([lags(z, p, first), lags(rough, q, first)]), z[first:])
    model = Model(c, found[:p], found[p:])
    return model if stable(model.ar) and stable(-model.ma) else Model(float(z[p:].mean()), np.zeros(p), np.zeros(q))


def _improve(z: np.ndarray, model: Model, rounds: int = 50) -> Model:
    p, damping = len(model.ar), 1e-3

    def unpack(v: np.ndarray) -> Model:
        return Model(float(v[0]), v[1:1 + p], v[1 + p:])
    now = np.r_[model.c, model.ar, model.ma]
    e = residuals(z, model)
    for _ in range(rounds):
        steps = 1e-6 * np.maximum(np.abs(now), 1e-2)
        slope = np.column_stack([(residuals(z, unpack(now + s)) - e) / s.max() for s in np.diag(steps)])
        square = slope.T @ slope
        move = np.linalg.lstsq(square + damping * np.diag(np.diag(square) + 1e-12), -slope.T @ e, rcond=None)[0]
        new = unpack(now + move)
        trial = residuals(z, new) if stable(new.ar) and stable(-new.ma) else None
        if trial is not None and trial @ trial < e @ e:
            done = e @ e - trial @ trial < 1e-12 * (e @ e)
            now, e, damping = now + move, trial, damping / 5
            if done:
                break
        else:
            damping *= 10
            if damping > 1e8:
                break
    return unpack(now)


def continue_series(y: np.ndarray, d: int, model: Model, horizon: int) -> np.ndarray:
    """The next ``horizon`` values of ``y``, with future residuals of 0."""
    z = np.diff(y, d)
    past, e = list(z), list(residuals(z, model))
    for _ in range(horizon):
        past.append(model.c + sum(a * past[-i] for i, a in enumerate(model.ar, start=1))
                    + sum(m * e[-j] for j, m in enumerate(model.ma, start=1) if j <= len(e)))
        e.append(0.0)
    ahead = np.array(past[len(z):])
    for level in range(d - 1, -1, -1):
        ahead = np.diff(y, level)[-1] + np.cumsum(ahead)
    return ahead


# --- automatic order selection -----------------------------------------------

def kpss_level(y: np.ndarray) -> float:
    """KPSS statistic for level stationarity with a Bartlett window."""
    n = len(y)
    e = y - y.mean()
    s = np.cumsum(e)
    most = int(np.floor(4 * (n / 100.0) ** 0.25))
    long_run = (e @ e) / n
    for k in range(1, min(most, n - 1) + 1):
        long_run += 2 * (1 - k / (most + 1)) * (e[k:] @ e[:-k]) / n
    return float((s @ s) / (n * n * long_run)) if long_run > 0 else 0.0


def choose_order(y: np.ndarray, max_p: int = 5, max_d: int = 2, max_q: int = 5) -> tuple[int, Model, float | None]:
    """Differencing, model and AIC; only the length of ``y`` limits the order further.

    The sum of squared residuals never exceeds that of the best constant.
    """
    d, z = 0, y
    while d < max_d and len(z) > 4 and np.ptp(z) > 0 and kpss_level(z) > KPSS_CRITICAL_5PCT:
        d, z = d + 1, np.diff(z)
    mean, scale = float(z.mean()), float(z.std())
    if np.ptp(z) == 0 or scale == 0:
        return d, Model(float(z[0]), np.zeros(0), np.zeros(0)), None
    unit = (z - mean) / scale
    # All candidates are compared over the days that the largest of them has.
    common = min(max_p, len(z) // 3)
    days = len(z) - common
    best, rough = None, long_residuals(unit)
    for p in range(common + 1):
        for q in range(max_q + 1):
            if 3 * (p + q + 1) > days and p + q:
                continue
            model = _start(unit, p, q, *rough) if q else fit_order(unit, p, 0)
            e = residuals(unit, model)
            worst = ((unit[p:] - unit[p:].mean()) ** 2).sum()
            if not stable(model.ar) or e @ e > worst * (1 + 1e-12) or not e[common:].any():
                continue
            aic = days * np.log((e[common:] ** 2).mean()) + 2 * (p + q + 1)
            if best is None or aic < best[0] - 1e-6:
                best = aic, model
    if best is None:
        return d, Model(mean, np.zeros(0), np.zeros(0)), None
    aic, model = best
    c = scale * model.c + mean * (1 - model.ar.sum())
    return d, Model(float(c), model.ar, model.ma), float(aic + days * np.log(scale ** 2))


# --- Spark -------------------------------------------------------------------

def _per_series(series: DataFrame, keys: Sequence[str], fields: str, fit: Callable[[np.ndarray], list[tuple]]) -> DataFrame:
    """Rows of ``fields`` that ``fit`` makes of every series, after its keys and ``last_day``."""
    keys = list(keys)
    names = [f.split()[0] for f in fields.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for row in pdf.to_dict("records"):
                values = np.asarray(row["values"], dtype=float)
                if len(values):
                    last = (pd.Timestamp(row["start"]) + pd.Timedelta(days=len(values) - 1)).date()
                    rows += [(*[row[k] for k in keys], last, *found) for found in fit(values)]
            yield pd.DataFrame(rows, columns=[*keys, "last_day", *names])
    schema = ", ".join(x for x in (key_schema(series, keys), "last_day date", fields) if x)
    return spread(series).mapInPandas(run, schema)


def auto_arima(series: DataFrame, keys: Sequence[str], horizon: int, max_p: int = 5, max_d: int = 2,
               max_q: int = 5) -> DataFrame:
    """Automatic order, fit and forecast: ``keys..., p, d, q, c, ar, ma, aic, step, day, forecast``.

    A constant series forecasts its value and has no ``aic``; an empty one has no rows.
    """
    def fit(y: np.ndarray) -> list[tuple]:
        d, model, aic = choose_order(y, max_p, max_d, max_q)
        return [(len(model.ar), d, len(model.ma), model.c, model.ar.tolist(), model.ma.tolist(), aic,
                 continue_series(y, d, model, horizon).tolist())]
    found = _per_series(series, keys, "p int, d int, q int, c double, ar array<double>, ma array<double>, aic double, "
                                      "ahead array<double>", fit)
    step = (F.col("_i") + 1).cast("int")
    return found.select("*", F.posexplode("ahead").alias("_i", "forecast")).select(
        *keys, "p", "d", "q", "c", "ar", "ma", "aic", step.alias("step"), F.date_add("last_day", step).alias("day"), "forecast")


def fitted_series(series: DataFrame, keys: Sequence[str], order: tuple[int, int, int], horizon: int) -> DataFrame:
    """Each day's value beside what the model expected, continued for ``horizon`` days.

    Returns ``keys..., day, count, expected, score``.  ``expected`` is the value
    less its residual, and ``score`` the residual in units of their usual size;
    it is null ahead of the series and where every residual is 0.
    """
    p, d, q = order

    def fit(y: np.ndarray) -> list[tuple]:
        if len(y) < p + d + q + 3:
            p_, d_, model = 0, 0, Model(float(y.mean()), np.zeros(0), np.zeros(0))
        else:
            p_, d_, model = p, d, fit_order(np.diff(y, d), p, q)
        e = np.r_[np.zeros(d_), residuals(np.diff(y, d_), model)]
        size = np.sqrt((e @ e) / max(len(y) - p_ - d_, 1))
        rows = [(i - len(y) + 1, v, v - r, r / size if size > 0 else None) for i, (v, r) in enumerate(zip(y.tolist(), e.tolist()))]
        return rows + [(i, None, v, None) for i, v in enumerate(continue_series(y, d_, model, horizon).tolist(), start=1)]
    found = _per_series(series, keys, "offset int, count double, expected double, score double", fit)
    return found.select(*keys, F.date_add("last_day", F.col("offset")).alias("day"), "count", "expected", "score")


def backtest(series: DataFrame, keys: Sequence[str], orders: Sequence[tuple[int, int, int]], held_out: int,
             least_days: int) -> DataFrame:
    """Mean absolute error of every order over the last ``held_out`` days, which the models don't see.

    Series of fewer than ``least_days`` days have no rows.
    """
    def fit(y: np.ndarray) -> list[tuple]:
        if len(y) < least_days:
            return []
        seen, later = y[:-held_out], y[-held_out:]
        return [(p, d, q, float(np.abs(continue_series(seen, d, fit_order(np.diff(seen, d), p, q), held_out) - later).mean()))
                for p, d, q in orders]
    return _per_series(series, keys, "p int, d int, q int, mae double", fit).drop("last_day")
