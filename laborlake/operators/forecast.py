"""Seasonal ARIMA fitting and dynamic prediction for many series in parallel.

Spark groups the monthly rows by series key and hands each series (one row
per month) to a NumPy kernel in ``applyInPandas``; series are independent,
so a thousand series spread over the cluster like any other grouped job, and
one series that cannot be fitted reports a status instead of failing the
others.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laborlake.operators import sarima_math as sm
from laborlake.operators.joins import counted_broadcast
from laborlake.operators.diagnostics import SERIES_KEY, _keyed, _schema_fields, _shipped, _spread
from laborlake.session import materialize

PARAMS = ["phi", "theta", "phi_sazonal", "theta_sazonal"]
FIT_FIELDS = [
    T.StructField("phi", T.DoubleType()),
    T.StructField("theta", T.DoubleType()),
    T.StructField("phi_sazonal", T.DoubleType()),
    T.StructField("theta_sazonal", T.DoubleType()),
    T.StructField("sigma2", T.DoubleType()),
    T.StructField("loglik", T.DoubleType()),
    T.StructField("n_obs", T.IntegerType()),
    T.StructField("status", T.StringType()),
]


def _with_status(df: DataFrame, status: DataFrame | None, keys: Sequence[str], gk: Sequence[str]) -> DataFrame:
    if status is None:
        return df.withColumn("status", F.lit("ok"))
    st = status.select(*keys, "status") if keys else status.select("status").withColumn(SERIES_KEY, F.lit("nacional"))
    # one status row per series: broadcast it (size checked) so the series
    # rows are not shuffled by key before the spread over task slots
    return df.join(counted_broadcast(st), list(gk), "left")


def _fit_one(y: np.ndarray, status: str | None) -> dict:
    if status not in (None, "ok"):
        return {**{p: None for p in PARAMS}, "sigma2": None, "loglik": None, "n_obs": None, "status": status}
    try:
        r = sm.fit(y)
        if not np.isfinite(r["loglik"]):
            # every difference is zero: no variance to estimate
            return {**{p: None for p in PARAMS}, "sigma2": None, "loglik": None, "n_obs": r["n_obs"], "status": "sem_variacao"}
        r["status"] = "ok"
        return r
    except Exception as exc:
        return {**{p: None for p in PARAMS}, "sigma2": None, "loglik": None, "n_obs": None, "status": f"falha: {type(exc).__name__}"}


def sarima_fit(series: DataFrame, status: DataFrame | None = None, keys: Sequence[str] = (), value: str = "saldo") -> DataFrame:
    """One parameter row per series: the four coefficients, sigma^2, the
    exact log-likelihood, observations after differencing and a status."""
    df, gk = _keyed(series, keys)
    df = _with_status(df, status, keys, gk)
    schema = T.StructType(_schema_fields(df, gk) + FIT_FIELDS)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        row = {k: pdf[k].iloc[0] for k in gk}
        row.update(_fit_one(pdf[value].to_numpy(dtype=float), pdf["status"].iloc[0]))
        out = pd.DataFrame([row])
        out["n_obs"] = out["n_obs"].astype("Int32")
        return out[[*gk, *[f.name for f in FIT_FIELDS]]]

    res = df.select(*gk, "pos", value, "status").transform(_spread(gk)).groupBy(*gk).applyInPandas(_shipped(run), schema)
    return res.drop(SERIES_KEY) if not keys else res


def _window(n: int, start: int | None, end: int | None, start_offset: int, end_offset: int) -> tuple[int, int]:
    s = start if start is not None else n + start_offset
    e = end if end is not None else n + end_offset
    return s, e


def sarima_predict(
    series: DataFrame,
    fits: DataFrame,
    keys: Sequence[str] = (),
    start: int | None = None,
    end: int | None = None,
    start_offset: int = -3,
    end_offset: int = 34,
    value: str = "saldo",
) -> DataFrame:
    """Dynamic predictions ``(keys..., pos, previsao)`` for positions
    ``start..end`` (absolute, or relative to each series' length through
    the offsets), conditioned on observations before ``start`` only, with
    each series' fitted coefficients.  Series whose fit is not 'ok' give no
    rows, and an absolute ``end`` stops at the last position a series has."""
    df, gk = _keyed(series, keys)
    f = fits if keys else fits.withColumn(SERIES_KEY, F.lit("nacional"))
    # stored first: counting the fits must not run every fit twice
    f = materialize(f.select(*gk, *PARAMS, "status"))
    joined = df.select(*gk, "pos", value).join(counted_broadcast(f), list(gk), "inner")
    schema = T.StructType(_schema_fields(df, gk) + [T.StructField("pos", T.IntegerType()), T.StructField("previsao", T.DoubleType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        cols = [*gk, "pos", "previsao"]
        if pdf["status"].iloc[0] != "ok":
            return pd.DataFrame(columns=cols)
        y = pdf[value].to_numpy(dtype=float)
        s, e = _window(len(y), start, end, start_offset, end_offset)
        if end is not None:
            e = min(e, len(y) - 1)
        if s > e:
            return pd.DataFrame(columns=cols)
        params = pdf[PARAMS].iloc[0].to_numpy(dtype=float)
        pred = sm.predict(y, params, s, e)
        out = pd.DataFrame({"pos": np.arange(s, e + 1, dtype="int32"), "previsao": pred})
        for k in gk:
            out.insert(0, k, pdf[k].iloc[0])
        return out[cols]

    res = joined.transform(_spread(gk)).groupBy(*gk).applyInPandas(_shipped(run), schema)
    return res.drop(SERIES_KEY) if not keys else res


def sarima_fit_predict(
    series: DataFrame,
    status: DataFrame | None = None,
    keys: Sequence[str] = (),
    start_offset: int = -3,
    end_offset: int = 34,
    value: str = "saldo",
) -> DataFrame:
    """Fit and predict in one grouped pass: ``(keys..., pos, previsao,
    status)`` for positions n+start_offset..n+end_offset of every series;
    a series that is not 'ok' gives one row per position with NULL previsao."""
    df, gk = _keyed(series, keys)
    df = _with_status(df, status, keys, gk)
    schema = T.StructType(_schema_fields(df, gk) + [
        T.StructField("pos", T.IntegerType()), T.StructField("previsao", T.DoubleType()), T.StructField("status", T.StringType())
    ])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        y = pdf[value].to_numpy(dtype=float)
        n = len(y)
        s, e = n + start_offset, n + end_offset
        fit = _fit_one(y, pdf["status"].iloc[0])
        if fit["status"] == "ok":
            pred = sm.predict(y, np.array([fit[p] for p in PARAMS]), s, e)
        else:
            pred = np.full(e - s + 1, np.nan)
        out = pd.DataFrame({"pos": np.arange(s, e + 1, dtype="int32"), "previsao": pred, "status": fit["status"]})
        for k in gk:
            out.insert(0, k, pdf[k].iloc[0])
        return out[[*gk, "pos", "previsao", "status"]]

    res = df.select(*gk, "pos", value, "status").transform(_spread(gk)).groupBy(*gk).applyInPandas(_shipped(run), schema)
    return res.drop(SERIES_KEY) if not keys else res
