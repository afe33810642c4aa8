"""Smoothed annual trends: a local quadratic fit (LOESS) and its pointwise band.

Per zone and metric the points are (x, y): x is the first day of each year in
days since 1970-01-01 and y the year's value; missing values are dropped. The
fit is evaluated on a grid of evenly spaced x0 from the first to the last x.
At each x0, h is the distance to the floor(span * n)-th nearest point, each
point weighs (1 - |u|^3)^3 with u = (x - x0) / h when |u| < 1, and the fit is
the value at x0 of the weighted least-squares quadratic in (x - x0). Fewer than
three points with positive weight give no fit.

The fit runs on built-in expressions: the grid is joined to the zone's points,
the k-th nearest distance comes from a window over each grid point, and the
3 x 3 normal equations are solved by Cramer's rule. The band needs the whole
smoother matrix, so it runs as a grouped pandas function per zone and metric;
a group holds one zone's annual series, whose size is the number of years and
does not grow with the station data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climetrics.operators.joins import join_on_keys
from climetrics.tables import TEMPERATURES

SPAN = 0.75
GRID_POINTS = 80
CONFIDENCE = 0.95
KEYS = ["level", "zone", "metric"]

TREND_COLUMNS = ["level", "zone", "metric", "point", "x_days", "fit"]
BAND_COLUMNS = ["level", "zone", "metric", "point", "fit", "se", "lower", "upper", "df"]
BAND_SCHEMA = ("level string, zone string, metric string, point int, fit double, se double, lower double, "
               "upper double, df double")


def trend_points(series: DataFrame, metrics: Sequence[str] = TEMPERATURES) -> DataFrame:
    """(level, zone, metric, x, y) of the year rows of a zone series; missing values dropped.

    ``series`` has one row per level, zone and year, with ``period`` the year's first day.
    """
    long = series.select("level", "zone", "period", *metrics).unpivot(
        ["level", "zone", "period"], list(metrics), "metric", "y")
    return long.where(F.col("y").isNotNull()).select(
        *KEYS, F.datediff("period", F.lit("1970-01-01").cast("date")).cast("double").alias("x"), "y")


def _det3(a, b, c, d, e, f, g, h, i):
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def loess_fit(points: DataFrame, span: float = SPAN, grid_points: int = GRID_POINTS) -> DataFrame:
    """The LOESS fit of every (level, zone, metric) at ``grid_points`` evenly spaced x0."""
    stats = (points.groupBy(*KEYS)
             .agg(F.min("x").alias("x_min"), F.max("x").alias("x_max"), F.count(F.lit(1)).alias("n"))
             .where(F.col("n") >= 3))
    step = (F.col("x_max") - F.col("x_min")) / F.lit(float(grid_points - 1))
    grid = stats.select(*KEYS, "n", F.explode(F.sequence(F.lit(1), F.lit(grid_points))).alias("point"),
                        "x_min", step.alias("step")).select(
        *KEYS, "n", "point", (F.col("x_min") + (F.col("point") - 1) * F.col("step")).alias("x0"))
    pairs = join_on_keys(grid, points, KEYS).select(*KEYS, "n", "point", "x0", "x", "y",
                                           F.abs(F.col("x") - F.col("x0")).alias("d"))
    at = Window.partitionBy(*KEYS, "point")
    q = F.floor(F.col("n") * F.lit(span))
    ranked = pairs.select("*", F.row_number().over(at.orderBy("d", "x")).alias("rank"))
    with_h = ranked.select("*", F.max(F.when(F.col("rank") == q, F.col("d"))).over(at).alias("h"))
    u = (F.col("x") - F.col("x0")) / F.col("h")
    w = F.when(F.abs(u) < 1, F.pow(1 - F.pow(F.abs(u), 3), 3)).otherwise(F.lit(0.0))
    weighted = with_h.select(*KEYS, "point", "x0", "y", u.alias("u"), w.alias("w"))
    uu, ww, yy = F.col("u"), F.col("w"), F.col("y")
    sums = weighted.groupBy(*KEYS, "point", "x0").agg(
        *[F.sum(ww * F.pow(uu, k)).alias(f"s{k}") for k in range(5)],
        *[F.sum(ww * F.pow(uu, k) * yy).alias(f"t{k}") for k in range(3)],
        F.count_if(ww > 0).alias("n_pos"))
    s = [F.col(f"s{k}") for k in range(5)]
    t = [F.col(f"t{k}") for k in range(3)]
    det = _det3(s[0], s[1], s[2], s[1], s[2], s[3], s[2], s[3], s[4])
    det0 = _det3(t[0], s[1], s[2], t[1], s[2], s[3], t[2], s[3], s[4])
    fit = F.when((F.col("n_pos") >= 3) & (det != 0), det0 / det)
    return sums.select(*KEYS, F.col("point").cast("int").alias("point"), F.col("x0").alias("x_days"),
                       fit.alias("fit"))


def loess_trend(series: DataFrame, metrics: Sequence[str] = TEMPERATURES, span: float = SPAN,
                grid_points: int = GRID_POINTS) -> DataFrame:
    """Smoothed trend line through each zone's annual values, on an evenly spaced grid."""
    return loess_fit(trend_points(series, metrics), span, grid_points).select(*TREND_COLUMNS)


# Student's t quantile, computed from the regularized incomplete beta function.

def _beta_cf(a: float, b: float, x: float) -> float:
    """Continued fraction for the incomplete beta function (modified Lentz method)."""
    tiny, eps = 1e-300, 1e-15
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def _beta_inc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_cf(a, b, x) / a
    return 1.0 - front * _beta_cf(b, a, 1.0 - x) / b


def t_cdf(t: float, df: float) -> float:
    """Cumulative distribution of Student's t with ``df`` (possibly fractional) degrees of freedom."""
    tail = 0.5 * _beta_inc(df / 2.0, 0.5, df / (df + t * t))
    return 1.0 - tail if t >= 0 else tail


def t_quantile(p: float, df: float) -> float:
    """Quantile of Student's t for 0.5 < p < 1, by bisection on the distribution function."""
    lo, hi = 0.0, 1.0
    while t_cdf(hi, df) < p and hi < 1e12:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def _smoother_rows(x: np.ndarray, centres: np.ndarray, span: float) -> np.ndarray:
    """Row i holds the weights that give the local quadratic fit at centres[i] (NaN when undefined)."""
    n = len(x)
    q = int(math.floor(span * n))
    rows = np.full((len(centres), n), np.nan)
    for i, x0 in enumerate(centres):
        d = np.abs(x - x0)
        h = np.sort(d)[q - 1]
        if not h > 0:
            continue
        u = (x - x0) / h
        w = np.where(np.abs(u) < 1, (1 - np.abs(u) ** 3) ** 3, 0.0)
        if np.count_nonzero(w > 0) < 3:
            continue
        X = np.column_stack([np.ones(n), u, u * u])
        A = X.T @ (w[:, None] * X)
        rows[i] = np.linalg.solve(A, (X * w[:, None]).T)[0]
    return rows


def band_for_group(pdf: pd.DataFrame, span: float = SPAN, grid_points: int = GRID_POINTS,
                   confidence: float = CONFIDENCE) -> pd.DataFrame:
    """Fit, standard error and pointwise band of one zone and metric's annual series."""
    pdf = pdf.sort_values("x")
    x, y = pdf["x"].to_numpy(float), pdf["y"].to_numpy(float)
    key = pdf.iloc[0]
    n = len(x)
    if n < 3:
        return pd.DataFrame(columns=BAND_COLUMNS)
    grid = x.min() + np.arange(grid_points) * ((x.max() - x.min()) / (grid_points - 1))
    L = _smoother_rows(x, x, span)
    G = _smoother_rows(x, grid, span)
    fit = G @ y
    resid_op = np.eye(n) - L
    M = resid_op.T @ resid_op
    d1, d2 = np.trace(M), np.trace(M @ M)
    rss = float(np.sum((y - L @ y) ** 2))
    sigma = math.sqrt(rss / d1) if np.isfinite(d1) and d1 > 0 and np.isfinite(rss) else float("nan")
    df = d1 * d1 / d2 if np.isfinite(d2) and d2 > 0 else float("nan")
    tq = t_quantile(0.5 + confidence / 2.0, df) if np.isfinite(df) and df > 0 else float("nan")
    se = sigma * np.sqrt(np.sum(G * G, axis=1))
    out = pd.DataFrame({
        "level": key["level"], "zone": key["zone"], "metric": key["metric"],
        "point": np.arange(1, grid_points + 1, dtype="int32"),
        "fit": fit, "se": se, "lower": fit - tq * se, "upper": fit + tq * se, "df": df,
    })
    missing = ~np.isfinite(fit)
    out.loc[missing, ["fit", "se", "lower", "upper"]] = np.nan
    for c in ("se", "lower", "upper"):
        out.loc[~np.isfinite(out[c]), c] = np.nan
    return out[BAND_COLUMNS]


def loess_band(series: DataFrame, metrics: Sequence[str] = TEMPERATURES, span: float = SPAN,
               grid_points: int = GRID_POINTS, confidence: float = CONFIDENCE) -> DataFrame:
    """Standard error and pointwise confidence band around each zone's smoothed annual trend."""
    points = trend_points(series, metrics)

    def one_group(pdf: pd.DataFrame) -> pd.DataFrame:
        return band_for_group(pdf, span, grid_points, confidence)

    return points.groupBy(*KEYS).applyInPandas(one_group, BAND_SCHEMA)


# The trend as charting tools draw it: the local fit is computed only at the
# vertices of a k-d tree over x (value and slope), and blended between
# vertices by cubic Hermite interpolation (Cleveland and Grosse, 1991).

CELL = 0.2
BOX_MARGIN = 0.005
RENDERED_COLUMNS = ["level", "zone", "metric", "point", "x_days", "fit", "se", "lower", "upper", "df",
                    "n_vertices"]
RENDERED_SCHEMA = ("level string, zone string, metric string, point int, x_days double, fit double, se double, "
                   "lower double, upper double, df double, n_vertices int")


def kd_vertices(x: np.ndarray, span: float = SPAN, cell: float = CELL) -> np.ndarray:
    """Cell boundaries of a 1-D k-d tree: cells with more than floor(n * span * cell) points split at their median.

    The bounding box is the data range widened by a small margin on each side.
    """
    xs = np.sort(np.asarray(x, float))
    n = len(xs)
    limit = max(1, int(math.floor(n * span * cell)))
    lo, hi = xs[0], xs[-1]
    margin = BOX_MARGIN * max(hi - lo, 1e-10 * max(abs(lo), abs(hi)) + 1e-30)
    found = {lo - margin, hi + margin}
    stack = [(lo - margin, hi + margin, xs)]
    while stack:
        a, b, pts = stack.pop()
        if len(pts) <= limit:
            continue
        k = len(pts)
        cut = pts[k // 2] if k % 2 else 0.5 * (pts[k // 2 - 1] + pts[k // 2])
        if not a < cut < b:
            continue
        found.add(cut)
        stack.append((a, cut, pts[pts <= cut]))
        stack.append((cut, b, pts[pts > cut]))
    return np.array(sorted(found))


def _vertex_operators(x: np.ndarray, vertices: np.ndarray, span: float):
    """Rows giving the local fit value and slope at each vertex, as linear maps of y."""
    n = len(x)
    q = int(math.floor(span * n))
    value = np.full((len(vertices), n), np.nan)
    slope = np.full((len(vertices), n), np.nan)
    for i, v in enumerate(vertices):
        d = np.abs(x - v)
        h = np.sort(d)[q - 1]
        if not h > 0:
            continue
        u = (x - v) / h
        w = np.where(np.abs(u) < 1, (1 - np.abs(u) ** 3) ** 3, 0.0)
        if np.count_nonzero(w > 0) < 3:
            continue
        X = np.column_stack([np.ones(n), u, u * u])
        coef = np.linalg.solve(X.T @ (w[:, None] * X), (X * w[:, None]).T)
        value[i], slope[i] = coef[0], coef[1] / h
    return value, slope


def _hermite_rows(points: np.ndarray, vertices: np.ndarray, value: np.ndarray, slope: np.ndarray) -> np.ndarray:
    """Rows mapping y to the cubic Hermite blend of vertex values and slopes at ``points``."""
    idx = np.clip(np.searchsorted(vertices, points, side="right") - 1, 0, len(vertices) - 2)
    a, b = vertices[idx], vertices[idx + 1]
    width = b - a
    t = (points - a) / width
    h00, h10 = 2 * t ** 3 - 3 * t ** 2 + 1, t ** 3 - 2 * t ** 2 + t
    h01, h11 = -2 * t ** 3 + 3 * t ** 2, t ** 3 - t ** 2
    return (h00[:, None] * value[idx] + (h10 * width)[:, None] * slope[idx]
            + h01[:, None] * value[idx + 1] + (h11 * width)[:, None] * slope[idx + 1])


def rendered_for_group(pdf: pd.DataFrame, span: float = SPAN, grid_points: int = GRID_POINTS,
                       confidence: float = CONFIDENCE, cell: float = CELL) -> pd.DataFrame:
    """Interpolated trend, standard error and band of one zone and metric's annual series."""
    pdf = pdf.sort_values("x")
    x, y = pdf["x"].to_numpy(float), pdf["y"].to_numpy(float)
    key = pdf.iloc[0]
    n = len(x)
    if n < 3:
        return pd.DataFrame(columns=RENDERED_COLUMNS)
    vertices = kd_vertices(x, span, cell)
    value, slope = _vertex_operators(x, vertices, span)
    grid = x.min() + np.arange(grid_points) * ((x.max() - x.min()) / (grid_points - 1))
    G = _hermite_rows(grid, vertices, value, slope)
    L = _hermite_rows(x, vertices, value, slope)
    fit = G @ y
    resid_op = np.eye(n) - L
    M = resid_op.T @ resid_op
    d1, d2 = np.trace(M), np.trace(M @ M)
    rss = float(np.sum((y - L @ y) ** 2))
    ok = np.isfinite(d1) and d1 > 0 and np.isfinite(d2) and d2 > 0 and np.isfinite(rss)
    sigma = math.sqrt(rss / d1) if ok else float("nan")
    df = d1 * d1 / d2 if ok else float("nan")
    tq = t_quantile(0.5 + confidence / 2.0, df) if ok else float("nan")
    se = sigma * np.sqrt(np.sum(G * G, axis=1))
    out = pd.DataFrame({
        "level": key["level"], "zone": key["zone"], "metric": key["metric"],
        "point": np.arange(1, grid_points + 1, dtype="int32"), "x_days": grid,
        "fit": fit, "se": se, "lower": fit - tq * se, "upper": fit + tq * se, "df": df,
        "n_vertices": np.int32(len(vertices)),
    })
    for c in ("fit", "se", "lower", "upper"):
        out.loc[~np.isfinite(out[c]), c] = np.nan
    return out[RENDERED_COLUMNS]


def rendered_trend(series: DataFrame, metrics: Sequence[str] = TEMPERATURES, span: float = SPAN,
                   grid_points: int = GRID_POINTS, confidence: float = CONFIDENCE, cell: float = CELL) -> DataFrame:
    """Each zone's annual trend as a chart draws it: k-d tree vertices blended by cubic Hermite interpolation."""
    points = trend_points(series, metrics)

    def one_group(pdf: pd.DataFrame) -> pd.DataFrame:
        return rendered_for_group(pdf, span, grid_points, confidence, cell)

    return points.groupBy(*KEYS).applyInPandas(one_group, RENDERED_SCHEMA)
