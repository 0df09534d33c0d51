"""Numerical kernels: known answers, brute-force comparisons and coefficient
recovery on generated series."""

import math

import numpy as np
import pytest

from laborlake.operators import sarima_math as sm
from laborlake.operators import timeseries_math as tsm

SERIES = np.array([3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8], dtype=float)


def test_acf_known_answer():
    r = tsm.acf(SERIES, 3)
    assert r[0] == pytest.approx(1.0)
    assert r[1:] == pytest.approx([-0.077044, -0.088050, 0.273585], abs=1e-6)


def test_adf_known_answer_at_lag_zero():
    r = tsm.adf(SERIES, fixed_lag=0)
    assert r["estatistica"] == pytest.approx(-2.959427, abs=1e-6)
    assert r["p_valor"] == pytest.approx(0.038861, abs=1e-6)
    assert r["observacoes"] == 11


def test_mackinnon_textbook_critical_values():
    assert tsm.mackinnon_pvalue(-3.43) == pytest.approx(0.0100, abs=2e-4)
    assert tsm.mackinnon_pvalue(-2.86) == pytest.approx(0.0502, abs=2e-4)
    assert tsm.mackinnon_pvalue(-2.57) == pytest.approx(0.0994, abs=2e-4)
    assert tsm.mackinnon_pvalue(-30) == 0.0 and tsm.mackinnon_pvalue(5) == 1.0


def test_adf_lag_choice_matches_brute_force_aic():
    rng = np.random.default_rng(7)
    y = np.cumsum(rng.normal(size=120))
    n = len(y)
    maxlag = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    best, best_aic = None, math.inf
    dy = np.diff(y)
    for p in range(maxlag + 1):
        rows = range(maxlag + 1, n)
        X = np.array([[1.0, y[t - 1]] + [dy[t - 1 - j] for j in range(1, p + 1)] for t in rows])
        Y = np.array([dy[t - 1] for t in rows])
        beta = np.linalg.lstsq(X, Y, rcond=None)[0]
        rss = float(((Y - X @ beta) ** 2).sum())
        aic = len(Y) * math.log(rss / len(Y)) + 2 * X.shape[1]
        if aic < best_aic:
            best, best_aic = p, aic
    assert tsm.adf(y)["lags"] == best
    assert tsm.adf(y)["observacoes"] == n - best - 1


def test_correlogram_equals_direct_sums():
    rng = np.random.default_rng(3)
    y = rng.normal(size=50)
    d = y - y.mean()
    direct = [float(d[k:] @ d[: len(y) - k]) / float(d @ d) for k in range(1, len(y))] + [0.0]
    assert tsm.correlogram(y) == pytest.approx(direct, abs=1e-12)
    assert np.isnan(tsm.correlogram(np.ones(10))).all()


def test_bartlett_band():
    r = np.array([1.0, 0.5, 0.2])
    band = tsm.bartlett_band(r, 100)
    assert band[0] == 0.0
    assert band[1] == pytest.approx(1.959964 * math.sqrt(1 / 100))
    assert band[2] == pytest.approx(1.959964 * math.sqrt((1 + 2 * 0.25) / 100))


def test_acovf_matches_long_ma_expansion():
    ar, ma = sm.arma_polys(np.array([0.5, 0.3, 0.3, -0.6]))
    g = sm.arma_acovf(ar, ma, 30)
    psi = np.zeros(4000)
    for j in range(4000):
        psi[j] = (ma[j] if j < len(ma) else 0.0) + sum(ar[i - 1] * psi[j - i] for i in range(1, len(ar) + 1) if j - i >= 0)
    for k in range(31):
        assert g[k] == pytest.approx(float(psi[: 4000 - k] @ psi[k:]), rel=1e-9, abs=1e-12)


def _kalman_free_loglik(params, w):
    """Independent check: innovations algorithm on autocovariances from the
    truncated MA(infinity) weights."""
    ar, ma = sm.arma_polys(np.asarray(params))
    n = len(w)
    psi = np.zeros(3000)
    for j in range(3000):
        psi[j] = (ma[j] if j < len(ma) else 0.0) + sum(ar[i - 1] * psi[j - i] for i in range(1, len(ar) + 1) if j - i >= 0)
    g = np.array([psi[: 3000 - k] @ psi[k:] for k in range(n)])
    theta = np.zeros((n, n))
    v = np.zeros(n)
    v[0] = g[0]
    for i in range(1, n):
        for k in range(i):
            s = sum(theta[k, k - j] * theta[i, i - j] * v[j] for j in range(k))
            theta[i, i - k] = (g[i - k] - s) / v[k]
        v[i] = g[0] - sum(theta[i, i - j] ** 2 * v[j] for j in range(i))
    e = np.zeros(n)
    for i in range(n):
        e[i] = w[i] - sum(theta[i, j] * e[i - j] for j in range(1, i + 1))
    sigma2 = float(np.sum(e**2 / v)) / n
    return -0.5 * n * (math.log(2 * math.pi * sigma2) + 1) - 0.5 * float(np.sum(np.log(v)))


def test_exact_likelihood_matches_innovations_algorithm():
    rng = np.random.default_rng(11)
    w = rng.normal(size=40)
    params = np.array([0.4, -0.2, 0.3, -0.5])
    ll, _ = sm.loglik(params, w)
    assert ll == pytest.approx(_kalman_free_loglik(params, w), rel=1e-7)


def _simulate(n, params, seed):
    rng = np.random.default_rng(seed)
    ar, ma = sm.arma_polys(np.array(params))
    burn = 400
    e = rng.normal(size=n + burn)
    w = np.zeros(n + burn)
    for t in range(n + burn):
        w[t] = sum(ar[i - 1] * w[t - i] for i in range(1, len(ar) + 1) if t - i >= 0) + sum(
            ma[j] * e[t - j] for j in range(len(ma)) if t - j >= 0
        )
    w = w[burn:]
    y = np.zeros(n + 13)
    for t in range(13, n + 13):
        y[t] = w[t - 13] + y[t - 1] + y[t - 12] - y[t - 13]
    return y


def test_zero_coefficients_continue_line_plus_season_exactly():
    t = np.arange(60, dtype=float)
    y = 3.0 * t + 10.0 * np.sin(2 * np.pi * t / 12) + 7.0
    pred = sm.predict(y, np.zeros(4), 57, 94)
    tt = np.arange(57, 95, dtype=float)
    assert pred == pytest.approx(3.0 * tt + 10.0 * np.sin(2 * np.pi * tt / 12) + 7.0, abs=1e-8)


def test_fit_recovers_coefficients_on_generated_series():
    true = np.array([0.5, 0.3, 0.3, -0.6])
    estimates = []
    for seed in (1, 2, 3):
        f = sm.fit(_simulate(240, true, seed))
        estimates.append([f["phi"], f["theta"], f["phi_sazonal"], f["theta_sazonal"]])
    mean = np.mean(estimates, axis=0)
    assert mean == pytest.approx(true, abs=0.25)


def test_fit_reaches_the_best_of_many_starts():
    y = _simulate(80, [0.2, 0.1, -0.3, -0.4], 5)
    w = sm.difference(y)
    f = sm.fit(y)
    rng = np.random.default_rng(0)
    best = -math.inf
    for _ in range(40):
        p = rng.uniform(-0.95, 0.95, size=4)
        best = max(best, sm.loglik(p, w)[0])
    assert f["loglik"] >= best - 1e-4 * abs(best)
