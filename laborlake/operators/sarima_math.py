"""Seasonal ARIMA (1,1,1)(1,1,1,s) for one series, in NumPy.

Model (Box and Jenkins 1970):
    (1 - phi B)(1 - Phi B^s)(1 - B)(1 - B^s) y[t] = (1 + theta B)(1 + Theta B^s) e[t]

The differenced series w = (1 - B)(1 - B^s) y is a stationary ARMA(s+1, s+1)
with multiplicative coefficients.  Its exact Gaussian likelihood is computed
from the model autocovariances (the standard linear system for the first
s+2 autocovariances, then the AR recursion) and a Cholesky factor of the
N x N covariance matrix, with the innovation variance concentrated out.
Coefficients are kept inside (-1, 1) through a tanh map and the likelihood
is maximised by Nelder-Mead from the best, well-separated points of a
coarse grid.

Dynamic prediction conditions on the observed differences before ``start``
only: E[w_future | w_past] = G_fp G_pp^-1 w_past, then integrates back to
the level of y with observed values before ``start`` and predicted ones from
it on.  Series are short (one value per month), so these dense O(N^3) steps
cost milliseconds.
"""

from __future__ import annotations

import itertools
import math

import numpy as np

BOUND = 1.0 - 1e-7


def arma_polys(params: np.ndarray, s: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """AR coefficients a[1..p] (w[t] = sum a_i w[t-i] + ...) and MA
    coefficients b[0..q] (b[0] = 1) of the differenced series."""
    phi, theta, sphi, stheta = params
    a = np.zeros(s + 2)
    a[1] += phi
    a[s] += sphi
    a[s + 1] -= phi * sphi
    b = np.zeros(s + 2)
    b[0] = 1.0
    b[1] += theta
    b[s] += stheta
    b[s + 1] += theta * stheta
    return a[1:], b


def arma_acovf(ar: np.ndarray, ma: np.ndarray, nlags: int) -> np.ndarray:
    """Autocovariances 0..nlags of a causal ARMA with unit innovation variance.

    ``ar`` = a[1..p], ``ma`` = b[0..q] with b[0] = 1.  The first max(p, q)+1
    values solve a linear system; the rest follow the AR recursion, which
    only visits the non-zero AR lags."""
    p, q = len(ar), len(ma) - 1
    psi = np.zeros(q + 1)
    for j in range(q + 1):
        h = min(j, p)
        psi[j] = ma[j] + (float(ar[:h] @ psi[j - 1 :: -1][:h]) if h else 0.0)
    m = max(p, q) + 1
    rhs = np.array([float(ma[k:] @ psi[: q + 1 - k]) for k in range(m)])
    rows, cols, lags = _acovf_index(m, p)
    A = np.eye(m)
    np.subtract.at(A, (rows, cols), ar[lags - 1])
    g = np.linalg.solve(A, rhs)
    out = [0.0] * max(nlags + 1, m)
    out[:m] = g.tolist()
    terms = [(i + 1, float(c)) for i, c in enumerate(ar) if c != 0.0]
    for k in range(m, nlags + 1):
        acc = 0.0
        for i, c in terms:
            acc += c * out[k - i]
        out[k] = acc
    return np.asarray(out[: nlags + 1])


_INDEX_CACHE: dict[tuple[int, int], tuple[np.ndarray, np.ndarray, np.ndarray]] = {}


def _acovf_index(m: int, p: int):
    key = (m, p)
    if key not in _INDEX_CACHE:
        ks, cs, ls = [], [], []
        for k in range(m):
            for i in range(1, p + 1):
                ks.append(k)
                cs.append(abs(k - i))
                ls.append(i)
        _INDEX_CACHE[key] = (np.array(ks), np.array(cs), np.array(ls))
    return _INDEX_CACHE[key]


def difference(y: np.ndarray, s: int = 12) -> np.ndarray:
    y = np.asarray(y, dtype=float)
    d1 = y[1:] - y[:-1]
    return d1[s:] - d1[:-s]


_TOEPLITZ_CACHE: dict[int, np.ndarray] = {}


def _toeplitz(g: np.ndarray, n: int) -> np.ndarray:
    idx = _TOEPLITZ_CACHE.get(n)
    if idx is None:
        idx = _TOEPLITZ_CACHE[n] = np.abs(np.subtract.outer(np.arange(n), np.arange(n)))
    return g[idx]


def loglik(params: np.ndarray, w: np.ndarray, s: int = 12) -> tuple[float, float]:
    """Exact Gaussian log-likelihood of ``w`` with sigma^2 at its maximum;
    returns (loglik, sigma2).  -inf when the parameters are not admissible."""
    n = len(w)
    try:
        ar, ma = arma_polys(params, s)
        g = arma_acovf(ar, ma, n - 1)
        L = np.linalg.cholesky(_toeplitz(g, n))
    except np.linalg.LinAlgError:
        return -math.inf, math.nan
    z = np.linalg.solve(L, w)
    quad = float(z @ z)
    if not np.isfinite(quad) or quad <= 0:
        return -math.inf, math.nan
    sigma2 = quad / n
    logdet = 2.0 * float(np.sum(np.log(np.diag(L))))
    return -0.5 * n * (math.log(2.0 * math.pi * sigma2) + 1.0) - 0.5 * logdet, sigma2


def _to_params(u: np.ndarray) -> np.ndarray:
    return BOUND * np.tanh(u)


def _nelder_mead(f, x0: np.ndarray, step: float = 0.5, iters: int = 3000, tol: float = 1e-10) -> tuple[np.ndarray, float]:
    """Minimise ``f`` from ``x0`` (standard reflection/expansion/contraction/shrink)."""
    n = len(x0)
    pts = [x0] + [x0 + step * np.eye(n)[i] for i in range(n)]
    vals = [f(p) for p in pts]
    for _ in range(iters):
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        # stop on the spread of values only: near the (-1, 1) boundary the
        # tanh map flattens and the points may drift without changing f
        if abs(vals[-1] - vals[0]) <= tol * (abs(vals[0]) + tol):
            break
        centroid = np.mean(pts[:-1], axis=0)
        xr = centroid + (centroid - pts[-1])
        fr = f(xr)
        if fr < vals[0]:
            xe = centroid + 2.0 * (centroid - pts[-1])
            fe = f(xe)
            if fe < fr:
                pts[-1], vals[-1] = xe, fe
            else:
                pts[-1], vals[-1] = xr, fr
        elif fr < vals[-2]:
            pts[-1], vals[-1] = xr, fr
        else:
            if fr < vals[-1]:
                xc = centroid + 0.5 * (xr - centroid)
            else:
                xc = centroid + 0.5 * (pts[-1] - centroid)
            fc = f(xc)
            if fc < min(fr, vals[-1]):
                pts[-1], vals[-1] = xc, fc
            else:
                pts = [pts[0]] + [pts[0] + 0.5 * (p - pts[0]) for p in pts[1:]]
                vals = [vals[0]] + [f(p) for p in pts[1:]]
    i = int(np.argmin(vals))
    return pts[i], vals[i]


def fit(y: np.ndarray, s: int = 12, grid: tuple[float, ...] = (-0.9, -0.5, 0.0, 0.5, 0.9), starts: int = 6, min_spacing: float = 0.6) -> dict:
    """Maximum-likelihood fit of the four coefficients and sigma^2.

    The likelihood of these short series is often multimodal, so the search
    is global first: every point of a coarse grid over (-1, 1)^4 is scored,
    Nelder-Mead runs from the best ``starts`` points that lie at least
    ``min_spacing`` apart, and the best result is polished once more."""
    w = difference(y, s)

    def objective(u: np.ndarray) -> float:
        ll, _ = loglik(_to_params(u), w, s)
        return -ll if np.isfinite(ll) else 1e300

    points = [np.array(c) for c in itertools.product(grid, repeat=4)]
    scored = sorted((objective(np.arctanh(p / BOUND)), i) for i, p in enumerate(points))
    chosen: list[int] = []
    for _, i in scored:
        if all(np.max(np.abs(points[i] - points[j])) >= min_spacing for j in chosen):
            chosen.append(i)
        if len(chosen) == starts:
            break
    best_u, best_v = None, math.inf
    for i in chosen:
        u, v = _nelder_mead(objective, np.arctanh(points[i] / BOUND))
        if v < best_v:
            best_u, best_v = u, v
    best_u, best_v = _nelder_mead(objective, best_u, step=0.1)
    params = _to_params(best_u)
    ll, sigma2 = loglik(params, w, s)
    return {
        "phi": float(params[0]),
        "theta": float(params[1]),
        "phi_sazonal": float(params[2]),
        "theta_sazonal": float(params[3]),
        "sigma2": float(sigma2),
        "loglik": float(ll),
        "n_obs": int(len(w)),
    }


def predict(y: np.ndarray, params: np.ndarray, start: int, end: int, s: int = 12) -> np.ndarray:
    """Dynamic predictions of y at positions start..end (inclusive),
    conditioned on y[0..start-1] only."""
    y = np.asarray(y, dtype=float)
    d = s + 1
    total = end + 1
    w = difference(y[:start], s) if start > d else np.zeros(0)
    past = len(w)
    fut_idx = np.arange(max(start, d), total) - d
    if past > 0:
        ar, ma = arma_polys(np.asarray(params, dtype=float), s)
        g = arma_acovf(ar, ma, total - d)
        G_pp = _toeplitz(g, past)
        G_fp = g[np.abs(np.subtract.outer(fut_idx, np.arange(past)))]
        w_hat = G_fp @ np.linalg.solve(G_pp, w)
    else:
        w_hat = np.zeros(len(fut_idx))
    z = np.zeros(total)
    z[:start] = y[:start]
    for t in range(start, total):
        wt = w_hat[t - max(start, d)] if t >= d else 0.0
        z[t] = wt + z[t - 1] + (z[t - s] - z[t - d] if t >= d else 0.0)
    return z[start:total]
