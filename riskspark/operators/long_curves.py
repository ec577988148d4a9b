"""Logistic growth curves through series of any length.

``operators.curves`` fits a series in one task, which suits many short ones.  Here
all tasks work on every series: points with equal x become one row of sums, and
each step of the fit adds up squared errors and normal equations over these rows.
Each step tries several damping factors at once, so a pass is never in vain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.operators.curves import MIN_POINTS
from riskspark.operators.ranking import written

#: Starting points: b1 dense near 0, where curves differ most, and b2 in and around the data.
GRID = np.array([(sign * b1, b2) for b1 in np.geomspace(0.25, 400, 32) for sign in (-1, 1) for b2 in np.linspace(-1, 2, 49)])
#: Fits that go on from the best starting points, and the damping factors that each step tries.
STARTS, DAMPING = 4, np.array([0.0, 1e-3, 1e-1, 1.0, 10.0, 1e3, 1e6])
MAX_STEPS = 60
SUMS = ["sse", "g1", "g2", "h11", "h12", "h22"]


def _sum_up(points: DataFrame, tried: dict[str, np.ndarray], every: bool) -> dict[tuple[str, int], np.ndarray]:
    """``SUMS`` (only the first unless ``every``) per series and tried (b1, b2)."""
    names = SUMS if every else SUMS[:1]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for series, rows in batch.groupby("series"):
                if series not in tried:
                    continue
                b1, b2 = tried[series].T
                total = found.setdefault(series, np.zeros((len(names), len(b1))))
                for at in range(0, len(rows), 1024):
                    x, n, y, y2 = (rows[c].to_numpy(float)[at : at + 1024, None] for c in ("x", "n", "y", "y2"))
                    f = 1 / (1 + np.exp(np.clip(b1 * (x - b2), -700, 700)))
                    total[0] += (n * f * f - 2 * f * y + y2).sum(axis=0)
                    if every:
                        d1, d2 = -f * (1 - f) * (x - b2), f * (1 - f) * b1
                        for k, term in enumerate(((y - n * f) * d1, (y - n * f) * d2, n * d1 * d1, n * d1 * d2, n * d2 * d2), 1):
                            total[k] += term.sum(axis=0)
        for series, total in found.items():
            yield pd.DataFrame({"series": series, "k": np.arange(total.shape[1]), **dict(zip(names, total))})

    parts = points.mapInPandas(run, "series string, k int, " + ", ".join(f"{c} double" for c in names))
    summed = parts.groupBy("series", "k").agg(*[F.sum(c).alias(c) for c in names]).collect()
    return {(r["series"], r["k"]): np.array([r[c] for c in names]) for r in summed}


def _matrix(s: np.ndarray) -> np.ndarray:
    return np.array([[s[3], s[4]], [s[4], s[5]]])


def _is_minimum(b: np.ndarray, s: np.ndarray) -> bool:
    """Whether a full step from ``b`` stays near it.  Where the error keeps falling
    towards an infinite parameter, steps stay large or have no direction."""
    h, size = _matrix(s), np.sqrt(np.maximum(s[[3, 5]], 0))
    if not np.all(size > 0) or not np.all(np.isfinite(s)):
        return False
    unit = h / np.outer(size, size)
    if np.linalg.svd(unit, compute_uv=False)[-1] < 1e-13:
        return False
    return bool(np.all(np.abs(np.linalg.solve(unit, s[1:3] / size) / size) <= 1e-3 * (1 + np.abs(b))))


def fit_long_series(df: DataFrame, series: str, x: str, y: str) -> DataFrame:
    """(``series``, points, b1, b2, sse) per series: the curve 1 / (1 + exp(b1 (x - b2)))
    of least squared error over all its points with x and y.

    ``x`` should lie mostly in [0, 1].  The parameters are NULL for fewer than three
    points, a single x or no finite minimum.  Each series has a few numbers on the
    Spark driver, so there should be at most some thousands of them."""
    usable = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    sums = usable.groupBy(F.col(series).cast("string").alias("series"), F.col(x).cast("double").alias("x")).agg(
        F.count("*").cast("double").alias("n"), F.sum(y).alias("y"), F.sum(F.col(y) * F.col(y)).alias("y2"))
    points = written(sums, "curve_points")
    sizes = points.groupBy("series").agg(F.sum("n").alias("n"), F.count("*").alias("places")).collect()
    fits = {r["series"]: GRID for r in sizes if r["n"] >= MIN_POINTS and r["places"] > 1}
    errors = _sum_up(points, fits, every=False) if fits else {}
    at: dict[str, np.ndarray] = {}
    for name in fits:
        sse = np.array([errors[name, k][0] for k in range(len(GRID))])
        grid = sse.reshape(-1, 2, 49)  # local minima over b2, the best first
        low = np.pad(grid, ((0, 0), (0, 0), (1, 1)), constant_values=np.inf)
        local = np.flatnonzero((grid <= low[..., :-2]) & (grid <= low[..., 2:]))
        at[name] = GRID[local[np.argsort(sse[local], kind="stable")[:STARTS]]]
    state = _sum_up(points, at, every=True) if at else {}
    moving = {(name, k) for name in at for k in range(len(at[name]))}
    for _ in range(MAX_STEPS):
        if not moving:
            break
        order = sorted(moving)
        tried = {key: at[key[0]][key[1]] + _steps(state[key]) for key in order}
        together = {name: np.concatenate([tried[key] for key in order if key[0] == name]) for name in {key[0] for key in order}}
        found, used = _sum_up(points, together, every=True), dict.fromkeys(together, 0)
        for name, k in order:
            own = [found[name, used[name] + j] for j in range(len(DAMPING))]
            used[name] += len(DAMPING)
            best = int(np.argmin([s[0] if np.isfinite(s[0]) else np.inf for s in own]))
            gain = state[name, k][0] - own[best][0]
            if gain > 0:
                at[name][k], state[name, k] = tried[name, k][best], own[best]
            if not gain > 1e-15 * state[name, k][0]:
                moving.discard((name, k))
    rows = []
    for r in sizes:
        name = r["series"]
        fitted = sorted((state[name, k][0], k) for k in range(len(at.get(name, ()))))
        b = at[name][fitted[0][1]] if fitted else None
        good = fitted and _is_minimum(b, state[name, fitted[0][1]])
        rows.append((name, int(r["n"]), *((float(b[0]), float(b[1]), max(float(fitted[0][0]), 0.0)) if good else (None, None, None))))
    out = df.sparkSession.createDataFrame(rows, "series string, points long, b1 double, b2 double, sse double")
    return out.select(F.col("series").cast(df.schema[series].dataType).alias(series), "points", "b1", "b2", "sse")


def _steps(s: np.ndarray) -> np.ndarray:
    """Steps from the sums at a point, one for each damping factor."""
    h = _matrix(s)
    damped = h + DAMPING[:, None, None] * np.diag(np.maximum(np.diag(h), 1e-12)) + 1e-300 * np.eye(2)
    steps = [np.linalg.lstsq(m, s[1:3], rcond=None)[0] if np.all(np.isfinite(m)) else np.zeros(2) for m in damped]
    return np.array(steps)
