"""Logistic growth curves: scaling, evaluation and per-series least squares.

The curve is f(x) = 1 / (1 + exp(b1 (x - b2))); a negative b1 means growth.
Series are scaled per series (x by min and max period, y by the signed
maximum value) with window aggregates partitioned by the series key, so the
points are shuffled once by series.  Fitting runs per series with
``applyInPandas``: a series is one short run of yearly points, so each group
is small while the number of series (and so the parallelism) grows with
the data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.functions.columns import col

MIN_POINTS = 3
MAX_ITER = 500


def logistic_curve(x: str | Column, b1: float | Column, b2: float | Column) -> Column:
    b1 = b1 if isinstance(b1, Column) else F.lit(float(b1))
    b2 = b2 if isinstance(b2, Column) else F.lit(float(b2))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(b1 * (col(x) - b2)))


def scale_series(df: DataFrame, by: Sequence[str], period: str = "period", value: str = "value") -> DataFrame:
    """Adds x_scaled = (period - min) / (max - min) (NULL for a single
    period), y_scaled = value / max value (NULL when the maximum is 0) and
    the scalers period_min, period_max, value_max."""
    w = Window.partitionBy(*by)
    scaled = df.withColumns({
        "period_min": F.min(period).over(w),
        "period_max": F.max(period).over(w),
        "value_max": F.max(value).over(w),
    })
    span = (F.col("period_max") - F.col("period_min")).cast("double")
    return scaled.withColumns({
        "x_scaled": F.when(span > 0, (F.col(period) - F.col("period_min")).cast("double") / span),
        "y_scaled": F.when(F.col("value_max") != 0, F.col(value) / F.col("value_max")),
    })


# ------------------------------------------------------------ the solver

def _curve(x: np.ndarray, b1: float, b2: float) -> np.ndarray:
    z = np.clip(b1 * (x - b2), -700.0, 700.0)
    return 1.0 / (1.0 + np.exp(z))


def _sse(x, y, b):
    r = y - _curve(x, b[0], b[1])
    return float(r @ r)


_GRID_B1 = np.linspace(-60.0, 60.0, 61)
_GRID_B2 = np.linspace(-1.0, 2.0, 31)


def _start(x: np.ndarray, y: np.ndarray) -> list[tuple[float, float]]:
    """Starting points: a linear fit of ln(1/y - 1) on x where 0 < y < 1,
    and the best point of a coarse (b1, b2) grid, evaluated at once."""
    starts = []
    inside = (y > 0) & (y < 1)
    if inside.sum() >= 2 and np.ptp(x[inside]) > 0:
        slope, icpt = np.polyfit(x[inside], np.log(1.0 / y[inside] - 1.0), 1)
        if slope != 0 and np.isfinite(slope) and np.isfinite(icpt):
            starts.append((float(slope), float(-icpt / slope)))
    b1, b2 = np.meshgrid(_GRID_B1, _GRID_B2, indexing="ij")
    z = np.clip(b1[..., None] * (x[None, None, :] - b2[..., None]), -700.0, 700.0)
    sse = ((y - 1.0 / (1.0 + np.exp(z))) ** 2).sum(axis=-1)
    i, j = np.unravel_index(np.argmin(sse), sse.shape)
    starts.append((float(_GRID_B1[i]), float(_GRID_B2[j])))
    return starts


def levenberg_marquardt(x: np.ndarray, y: np.ndarray, b0: tuple[float, float],
                        max_iter: int = MAX_ITER, tol: float = 1e-14) -> tuple[np.ndarray, float, bool, int]:
    """Least-squares (b1, b2) from ``b0``: (params, sse, converged, iterations).

    Converged means the relative decrease of the squared error and the
    relative step both fell below ``tol`` (or the gradient vanished).
    """
    b = np.array(b0, dtype=float)
    lam = 1e-3
    sse = _sse(x, y, b)
    for it in range(1, max_iter + 1):
        f = _curve(x, b[0], b[1])
        r = y - f
        d = f * (1.0 - f)
        jac = np.column_stack((-d * (x - b[1]), d * b[0]))  # d f / d (b1, b2)
        g = jac.T @ r
        h = jac.T @ jac
        if np.max(np.abs(g)) < 1e-15:
            return b, sse, True, it
        improved = False
        for _ in range(60):
            a = h + lam * np.diag(np.maximum(np.diag(h), 1e-12))
            try:
                step = np.linalg.solve(a, g)
            except np.linalg.LinAlgError:
                lam *= 10.0
                continue
            cand = b + step
            new = _sse(x, y, cand)
            if np.isfinite(new) and new <= sse:
                lam = max(lam / 10.0, 1e-12)
                small = np.all(np.abs(step) <= tol * (np.abs(b) + tol)) or (sse - new) <= tol * max(sse, 1e-300)
                b, sse, improved = cand, new, True
                if small:
                    return b, sse, True, it
                break
            lam *= 10.0
        if not improved:
            return b, sse, True, it
    return b, sse, False, max_iter


def fit_points(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float, bool, int]:
    """Best fit over several starting points: (b1, b2, sse, converged, iterations)."""
    best = None
    total_iter = 0
    for b0 in _start(x, y):
        b, sse, ok, it = levenberg_marquardt(x, y, b0)
        total_iter += it
        if np.isfinite(sse) and (best is None or sse < best[2] - 1e-15 * max(best[2], 1.0)):
            best = (float(b[0]), float(b[1]), sse, ok)
    return best[0], best[1], best[2], best[3], total_iter


def parameter_covariance(x: np.ndarray, y: np.ndarray, b1: float, b2: float) -> np.ndarray | None:
    """Covariance matrix of the fitted (b1, b2): squared error / (n - 2) times the
    inverse of J'J.  None unless (b1, b2) is a minimum with invertible J'J: where
    the error keeps falling towards an infinite parameter, a Newton step stays large."""
    f = _curve(x, b1, b2)
    d = f * (1.0 - f)
    jac = np.column_stack((-d * (x - b2), d * b1))
    size = np.sqrt((jac**2).sum(axis=0))
    if not np.all(size > 0):
        return None
    unit = jac / size  # columns of length 1, so that the rank does not depend on their scale
    if np.linalg.svd(unit, compute_uv=False)[-1] < 1e-7:
        return None
    inverse = np.linalg.inv(unit.T @ unit) / np.outer(size, size)
    step = inverse @ (jac.T @ (y - f))
    if np.any(np.abs(step) > 1e-3 * (1.0 + np.abs([b1, b2]))):
        return None
    return float(np.sum((y - f) ** 2)) / (len(x) - 2) * inverse


FIT_SCHEMA = ("points long, test_points long, b1 double, b2 double, sse double, converged boolean, "
              "iterations int, var_b1 double, var_b2 double, cov_b1_b2 double, mae double, mse double, r2 double")


def _fit_group(pdf: pd.DataFrame, by: list[str]) -> pd.DataFrame:
    keys = {k: pdf[k].iloc[0] for k in by}
    usable = pdf[pdf["_x"].notna() & pdf["_y"].notna()]
    train = usable[usable["_train"]]
    test = usable[~usable["_train"]]
    out = dict(keys, points=len(train), test_points=len(test), b1=None, b2=None, sse=None,
               converged=False, iterations=0, var_b1=None, var_b2=None, cov_b1_b2=None, mae=None, mse=None, r2=None)
    if len(train) >= MIN_POINTS:
        x = train["_x"].to_numpy(float)
        y = train["_y"].to_numpy(float)
        b1, b2, sse, ok, its = fit_points(x, y)
        out.update(b1=b1, b2=b2, sse=sse, converged=bool(ok), iterations=int(its))
        cov = parameter_covariance(x, y, b1, b2)
        if cov is not None:
            out.update(var_b1=cov[0, 0], var_b2=cov[1, 1], cov_b1_b2=cov[0, 1])
        if len(test):
            yt = test["_y"].to_numpy(float)
            err = yt - _curve(test["_x"].to_numpy(float), b1, b2)
            out["mae"] = float(np.mean(np.abs(err)))
            out["mse"] = float(np.mean(err**2))
            ss = float(np.sum((yt - yt.mean()) ** 2))
            out["r2"] = 1.0 - float(np.sum(err**2)) / ss if ss > 0 else None
    return pd.DataFrame([out])


def fit_logistic(df: DataFrame, by: Sequence[str], x: str = "x_scaled", y: str = "y_scaled",
                 train: str | Column | None = None) -> DataFrame:
    """Per group: least-squares b1, b2 on the training points (all points
    when ``train`` is None), the squared error, convergence and iterations, the
    variances and covariance of the parameters, and MAE, MSE and R squared on the other points.  Groups with fewer than
    three training points get NULL parameters and converged false."""
    by = list(by)
    t = F.lit(True) if train is None else col(train)
    prepared = df.select(*by, F.col(x).alias("_x"), F.col(y).alias("_y"), t.alias("_train"))
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.select(*by).schema.fields)
    return prepared.groupBy(*by).applyInPandas(lambda pdf: _fit_group(pdf, by), f"{key_schema}, {FIT_SCHEMA}")
