"""Trend operators against an independent NumPy fit, plus exactness on quadratics."""

import datetime as dt
import math

import numpy as np
import pytest

from climetrics.operators import trend as T
from climetrics.plans import trends as P


def numpy_loess(x, y, grid, span=0.75):
    """Direct weighted least squares at each grid point, written independently of the operator."""
    n = len(x)
    q = int(math.floor(span * n))
    out = []
    for x0 in grid:
        h = sorted(abs(x - x0))[q - 1]
        w = np.array([(1 - abs((xi - x0) / h) ** 3) ** 3 if abs((xi - x0) / h) < 1 else 0.0 for xi in x])
        if (w > 0).sum() < 3:
            out.append(None)
            continue
        sw = np.sqrt(w)
        X = np.column_stack([np.ones(n), x - x0, (x - x0) ** 2])
        beta, *_ = np.linalg.lstsq(X * sw[:, None], y * sw, rcond=None)
        out.append(beta[0])
    return out


def _series(spark, values, zone="Z", start=1950):
    values = [None if v is None else float(v) for v in values]
    rows = [("department", zone, dt.date(start + i, 1, 1), v, v, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "level string, zone string, period date, temp_mean double, "
                                       "temp_min double, temp_max double")


def _x(values, start=1950):
    return np.array([(dt.date(start + i, 1, 1) - dt.date(1970, 1, 1)).days for i in range(len(values))], float)


def test_fit_matches_numpy(spark):
    rng = np.random.default_rng(7)
    values = list(12 + 0.02 * np.arange(60) + rng.normal(0, 0.5, 60))
    values[10] = None
    got = T.loess_trend(_series(spark, values), ["temp_mean"]).orderBy("point").toPandas()
    keep = [i for i, v in enumerate(values) if v is not None]
    x, y = _x(values)[keep], np.array([values[i] for i in keep])
    grid = x.min() + np.arange(80) * (x.max() - x.min()) / 79
    expected = numpy_loess(x, y, grid)
    assert len(got) == 80 and list(got.point) == list(range(1, 81))
    assert np.allclose(got.x_days, grid)
    assert np.allclose(got.fit.astype(float), np.array(expected, float), atol=1e-8)


def test_fit_reproduces_quadratics(spark):
    values = [3.0 + 0.1 * i - 0.002 * i * i for i in range(40)]
    got = T.loess_trend(_series(spark, values), ["temp_mean"]).toPandas()
    x = got.x_days.to_numpy()
    i = (x - _x(values)[0]) / 365.2425
    assert np.allclose(got.fit, 3.0 + 0.1 * i - 0.002 * i * i, atol=1e-3)


def test_short_series_give_no_rows(spark):
    assert T.loess_trend(_series(spark, [1.0, 2.0]), ["temp_mean"]).count() == 0


def test_t_quantile():
    assert abs(T.t_quantile(0.975, 1.0) - 12.706204736) < 1e-6
    assert abs(T.t_quantile(0.975, 10.0) - 2.228138852) < 1e-8
    for df in (2.5, 4.7, 13.3):
        q = T.t_quantile(0.975, df)
        xs = np.linspace(0.0, q, 100001)
        dens = math.gamma((df + 1) / 2) / (math.sqrt(df * math.pi) * math.gamma(df / 2)) \
            * (1 + xs * xs / df) ** (-(df + 1) / 2)
        assert abs(0.5 + np.trapezoid(dens, xs) - 0.975) < 1e-8
    assert abs(T.t_quantile(0.975, 1e6) - 1.959966) < 1e-5


def test_band_matches_numpy(spark):
    rng = np.random.default_rng(3)
    values = list(10 + 0.03 * np.arange(50) + rng.normal(0, 0.4, 50))
    series = _series(spark, values)
    band = T.loess_band(series, ["temp_mean"]).orderBy("point").toPandas()
    fit = T.loess_trend(series, ["temp_mean"]).orderBy("point").toPandas()
    assert np.allclose(band.fit, fit.fit, atol=1e-8)
    x, y = _x(values), np.array(values)
    n = len(x)
    L = np.array([[0.0] * n for _ in range(n)])
    for i in range(n):
        e = np.zeros(n)
        for j in range(n):
            e[:] = 0
            e[j] = 1
            L[i, j] = numpy_loess(x, e, [x[i]])[0]
    M = (np.eye(n) - L).T @ (np.eye(n) - L)
    d1, d2 = np.trace(M), np.trace(M @ M)
    assert np.allclose(band.df, d1 * d1 / d2)
    sigma = math.sqrt(np.sum((y - L @ y) ** 2) / d1)
    assert (band.se > 0).all() and (band.upper > band.fit).all() and (band.lower < band.fit).all()
    assert abs(band.se.min() / sigma) < 1.0


@pytest.mark.parametrize("job", ["annual_trend_loess", "trend_confidence_band"])
def test_jobs_run_on_tables(spark, sf_dir, job):
    out = getattr(P, job)(spark, sf_dir)
    pdf = out.toPandas()
    assert len(pdf) > 0 and len(pdf) % 80 == 0
    assert set(pdf.metric) == {"temp_mean", "temp_min", "temp_max"}


def test_table_band_fit_equals_trend_fit(spark, sf_dir):
    trend = P.annual_trend_loess(spark, sf_dir).toPandas().set_index(["level", "zone", "metric", "point"])
    band = P.trend_confidence_band(spark, sf_dir).toPandas().set_index(["level", "zone", "metric", "point"])
    joined = trend.join(band, rsuffix="_b", how="inner")
    assert len(joined) == len(trend) == len(band)
    both = joined.dropna(subset=["fit", "fit_b"])
    assert np.allclose(both.fit, both.fit_b, atol=1e-6)
    assert (joined.fit.isna() == joined.fit_b.isna()).all()


def test_trend_matches_sql(spark, sf_dir, duck):
    from tests.helpers import assert_same_rows

    assert_same_rows(P.annual_trend_loess(spark, sf_dir).toPandas(), duck.execute(P.ANNUAL_TREND_SQL).df(), tol=1e-7)


def test_kd_vertices_split_at_medians():
    x = np.arange(40, dtype=float)
    v = T.kd_vertices(x, span=0.75, cell=0.2)
    assert v[0] < 0 and v[-1] > 39 and np.all(np.diff(v) > 0)
    # Cells are right-closed: a point equal to a cut belongs to the cell on its left.
    counts = np.bincount(np.searchsorted(v, x, side="left"))
    assert counts.max() <= math.floor(40 * 0.75 * 0.2)
    small = T.kd_vertices(np.arange(5, dtype=float))
    assert np.bincount(np.searchsorted(small, np.arange(5.0), side="left")).max() <= 1


def test_rendered_trend_reproduces_quadratics_and_tracks_exact_fit(spark):
    values = [3.0 + 0.1 * i - 0.002 * i * i for i in range(60)]
    got = T.rendered_trend(_series(spark, values), ["temp_mean"]).orderBy("point").toPandas()
    i = (got.x_days.to_numpy() - _x(values)[0]) / 365.2425
    assert np.allclose(got.fit, 3.0 + 0.1 * i - 0.002 * i * i, atol=1e-3)
    rng = np.random.default_rng(11)
    noisy = list(12 + 0.02 * np.arange(70) + rng.normal(0, 0.5, 70))
    rendered = T.rendered_trend(_series(spark, noisy), ["temp_mean"]).orderBy("point").toPandas()
    exact = T.loess_trend(_series(spark, noisy), ["temp_mean"]).orderBy("point").toPandas()
    assert np.max(np.abs(rendered.fit - exact.fit)) < 0.1
    assert (rendered.upper > rendered.fit).all() and (rendered.n_vertices > 2).all()


def test_rendered_job_runs(spark, sf_dir):
    pdf = P.trend_as_rendered(spark, sf_dir).toPandas()
    assert len(pdf) > 0 and len(pdf) % 80 == 0
