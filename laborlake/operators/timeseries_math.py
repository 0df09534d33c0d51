"""NumPy kernels for one monthly series, run inside grouped Spark tasks.

Only aggregated series (one value per month, a few hundred at most) ever
reach these functions; Spark does the grouping and runs the series in
parallel.  Formulas:

* ACF: r[k] = sum_t (y[t]-m)(y[t-k]-m) / sum_t (y[t]-m)^2, one mean and one
  denominator for every lag.
* ADF (Said and Dickey 1984): regress dy[t] on a constant, y[t-1] and p
  lagged differences; tau is the t-ratio of y[t-1]; p chosen by AIC on the
  rows common to all candidates, then refitted on all usable rows.
* ADF p-value: MacKinnon (1994) approximate asymptotic distribution,
  constant-only case.
"""

from __future__ import annotations

import math

import numpy as np

Z95 = 1.959964
Z99 = 2.575829

# MacKinnon (1994) response-surface coefficients for the constant-only
# unit-root test: small-p polynomial, large-p polynomial, the tau where
# they switch, and the tau bounds beyond which the p-value is 0 or 1.
MACKINNON_SMALLP = (2.1659, 1.4412, 0.038269)
MACKINNON_LARGEP = (1.7339, 0.93202, -0.12745, -0.010368)
MACKINNON_STAR = -1.61
MACKINNON_MIN = -18.83
MACKINNON_MAX = 2.74


def normal_cdf(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def acf(y: np.ndarray, nlags: int) -> np.ndarray:
    """r[0..nlags]; NaN everywhere for a constant series."""
    y = np.asarray(y, dtype=float)
    d = y - y.mean()
    den = float(d @ d)
    n = len(y)
    out = np.full(nlags + 1, np.nan)
    if den == 0.0:
        return out
    for k in range(min(nlags, n - 1) + 1):
        out[k] = float(d[k:] @ d[: n - k]) / den
    if nlags >= n:
        out[n:] = 0.0
    return out


def correlogram(y: np.ndarray) -> np.ndarray:
    """r[1..n] of the whole series via FFT (O(n log n), no lag pairs)."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    d = y - y.mean()
    den = float(d @ d)
    if den == 0.0:
        return np.full(n, np.nan)
    size = 1 << (2 * n - 1).bit_length()
    f = np.fft.rfft(d, size)
    full = np.fft.irfft(f * np.conj(f), size)[:n] / den
    r = np.zeros(n)
    r[: n - 1] = full[1:n]
    return r


def bartlett_band(r: np.ndarray, n: int, z: float = Z95) -> np.ndarray:
    """Half-width of the Bartlett band at each lag: 0 at lag 0, else
    z * sqrt((1 + 2 * sum_{j<k} r[j]^2) / n)."""
    out = np.zeros(len(r))
    cum = 0.0
    for k in range(1, len(r)):
        out[k] = z * math.sqrt((1.0 + 2.0 * cum) / n)
        cum += r[k] ** 2
    return out


def _ols(X: np.ndarray, yv: np.ndarray):
    beta, *_ = np.linalg.lstsq(X, yv, rcond=None)
    resid = yv - X @ beta
    rss = float(resid @ resid)
    return beta, rss


def _adf_design(y: np.ndarray, p: int, first: int):
    """Rows t = first..n-1: dy[t] ~ 1 + y[t-1] + dy[t-1..t-p]."""
    dy = np.diff(y, prepend=np.nan)
    ts = np.arange(first, len(y))
    cols = [np.ones(len(ts)), y[ts - 1]]
    for j in range(1, p + 1):
        cols.append(dy[ts - j])
    return np.column_stack(cols), dy[ts]


def adf(y: np.ndarray, maxlag: int | None = None, fixed_lag: int | None = None) -> dict:
    """Augmented Dickey-Fuller test with a constant; returns statistic,
    p-value, lags used and observations used."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if fixed_lag is None:
        if maxlag is None:
            maxlag = min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), n // 2 - 2)
        maxlag = max(maxlag, 0)
        best, best_aic = 0, math.inf
        for p in range(maxlag + 1):
            X, yv = _adf_design(y, p, maxlag + 1)
            N, k = X.shape
            _, rss = _ols(X, yv)
            aic = N * math.log(rss / N) + 2 * k if rss > 0 else -math.inf
            if aic < best_aic - 1e-12:
                best, best_aic = p, aic
        p = best
    else:
        p = fixed_lag
    X, yv = _adf_design(y, p, p + 1)
    N, k = X.shape
    beta, rss = _ols(X, yv)
    if N <= k or np.linalg.matrix_rank(X) < k or rss <= 1e-12 * float(yv @ yv):
        # collinear or perfectly explained: the statistic is not defined
        return {"estatistica": None, "p_valor": None, "lags": None, "observacoes": None}
    sigma2 = rss / (N - k)
    cov = sigma2 * np.linalg.inv(X.T @ X)
    tau = float(beta[1] / math.sqrt(cov[1, 1]))
    return {"estatistica": tau, "p_valor": mackinnon_pvalue(tau), "lags": p, "observacoes": n - p - 1}


def mackinnon_pvalue(tau: float) -> float:
    if tau > MACKINNON_MAX:
        return 1.0
    if tau < MACKINNON_MIN:
        return 0.0
    if tau <= MACKINNON_STAR:
        c = MACKINNON_SMALLP
        return normal_cdf(c[0] + c[1] * tau + c[2] * tau**2)
    c = MACKINNON_LARGEP
    return normal_cdf(c[0] + c[1] * tau + c[2] * tau**2 + c[3] * tau**3)
