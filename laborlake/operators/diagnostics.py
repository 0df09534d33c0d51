"""Series diagnostics over many monthly series at once.

* ``acf_with_bands``: autocorrelation at bounded lags as a Spark job - each
  row is paired with the row ``k`` positions back by an equi-join on
  (series, position), products are summed per (series, lag), and the
  Bartlett band is a running window sum over lags.  The fan-out is bounded
  by the number of lags, never by the series length.
* ``pacf_band``: the Durbin-Levinson recursion over those autocorrelations,
  one short array per series.
* ``correlogram`` and ``adf_test`` run a small NumPy kernel
  per series inside ``groupBy(...).applyInPandas``: Spark groups and
  parallelises, each task sees one aggregated monthly series.

A series whose quality status is not 'ok' gets that status and NULL results;
it never stops the others.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laborlake.operators import timeseries_math as tsm
from laborlake.operators.joins import counted_broadcast

SERIES_KEY = "_serie"


def _spread(keys):
    """Range-partition series over all task slots before a grouped kernel.

    Monthly series are tiny, so adaptive execution would otherwise coalesce
    them into one partition and run every model fit in a single task.  An
    explicit repartition by ranges of the series key gives every task slot
    an equal share of the series (hashing a few dozen keys into as many
    slots leaves some empty and others doubled), and the grouping reuses
    that partitioning (no extra shuffle)."""

    def apply(df):
        return df.repartitionByRange(df.sparkSession.sparkContext.defaultParallelism, *keys)

    return apply


def _shipped(fn):
    """Register the kernel modules for by-value pickling before a grouped job."""
    from laborlake.operators.worker_code import ship_kernels

    ship_kernels()
    return fn


def _keyed(series: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Grouped-map jobs need a grouping column; the single national series
    gets a constant one."""
    if keys:
        return series, list(keys)
    return series.withColumn(SERIES_KEY, F.lit("nacional")), [SERIES_KEY]


def _schema_fields(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


def _acf(series: DataFrame, gk: Sequence[str], nlags: int, skip: int, value: str) -> DataFrame:
    """``(gk..., lag, n, acf)`` for lags 0..min(nlags, n-1) of each series' ``n``
    rows with ``pos >= skip``; NULL for a constant slice."""
    s = series.where(F.col("pos") >= skip).select(*gk, (F.col("pos") - skip).alias("t"), F.col(value).cast("double").alias("y"))
    stats = s.groupBy(*gk).agg(F.avg("y").alias("mu"), F.count(F.lit(1)).alias("n"))
    d = s.join(stats, gk).select(*gk, "t", (F.col("y") - F.col("mu")).alias("d"), "n")
    lagged = d.select(*gk, "t", "d", "n", F.explode(F.sequence(F.lit(0), F.least(F.lit(nlags), F.col("n") - 1))).alias("lag"))
    other = d.select(*gk, (F.col("t")).alias("t2"), F.col("d").alias("d2"))
    pairs = lagged.withColumn("t2", F.col("t") - F.col("lag")).join(other, [*gk, "t2"])
    num = pairs.groupBy(*gk, "lag").agg(F.sum(F.col("d") * F.col("d2")).alias("num"), F.max("n").alias("n"))
    den = d.groupBy(*gk).agg(F.sum(F.col("d") * F.col("d")).alias("den"))
    return num.join(den, gk).select(*gk, F.col("lag").cast("int"), "n", F.when(F.col("den") != 0, F.col("num") / F.col("den")).alias("acf"))


def acf_with_bands(series: DataFrame, keys: Sequence[str] = (), nlags: int = 40, skip: int = 13, value: str = "saldo", z: float = tsm.Z95) -> DataFrame:
    """``(keys..., lag, acf, banda)`` for lags 0..min(nlags, n-1) of each
    series' rows with ``pos >= skip``; NULL acf and band for a constant slice."""
    src, gk = _keyed(series, keys)
    acf = _acf(src, gk, nlags, skip, value)
    w = Window.partitionBy(*gk).orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.coalesce(F.sum(F.when(F.col("lag") >= 1, F.col("acf") * F.col("acf")).otherwise(F.lit(0.0))).over(w), F.lit(0.0))
    band = F.when(F.col("acf").isNull(), F.lit(None).cast("double")).when(F.col("lag") == 0, F.lit(0.0)).otherwise(
        F.lit(z) * F.sqrt((F.lit(1.0) + 2.0 * prior) / F.col("n"))
    )
    res = acf.select(*gk, "lag", "acf", band.alias("banda"))
    return res.drop(SERIES_KEY) if not keys else res


#: Partial autocorrelations from autocorrelations ``r`` by the Durbin-Levinson
#: recursion: ``phi`` fits the lags so far, ``v`` is the share of variance left.
#: The filter makes ``pacf`` an array that may hold NULLs.
_PACF = """
aggregate(
  filter(sequence(0, size(r) - 1), k -> k > 0),
  named_struct('phi', cast(array() as array<double>), 'v', 1D, 'pacf', filter(array(1D, null), x -> x is not null)),
  (s, k) -> transform(
    array((r[k] - aggregate(zip_with(s.phi, reverse(slice(r, 2, k - 1)), (p, x) -> p * x), 0D, (t, x) -> t + x)) / nullif(s.v, 0D)),
    a -> named_struct(
      'phi', concat(zip_with(s.phi, reverse(s.phi), (p, q) -> p - a * q), array(a)),
      'v', s.v * (1D - a * a),
      'pacf', concat(s.pacf, array(a))))[0],
  s -> s.pacf)
"""


def pacf_band(series: DataFrame, keys: Sequence[str] = (), nlags: int = 40, skip: int = 13, value: str = "saldo", z: float = tsm.Z95) -> DataFrame:
    """``(keys..., lag, pacf, banda)``: partial autocorrelations
    0..min(nlags, n//2 - 1) of each slice, with the flat band z/sqrt(n) (0 at
    lag 0); NULL after lag 0 for a constant slice."""
    src, gk = _keyed(series, keys)
    lags = _acf(src, gk, nlags, skip, value).where(F.col("lag") <= F.greatest(F.floor(F.col("n") / 2) - 1, F.lit(0)))
    r = lags.groupBy(*gk, "n").agg(F.sort_array(F.collect_list(F.struct("lag", "acf")))["acf"].alias("r"))
    res = r.select(*gk, "n", F.posexplode(F.expr(_PACF)).alias("lag", "pacf"))
    band = F.when(F.col("lag") == 0, F.lit(0.0)).otherwise(F.lit(z) / F.sqrt("n"))
    return res.select(*keys, "lag", "pacf", band.alias("banda"))


def correlogram(series: DataFrame, keys: Sequence[str] = (), value: str = "saldo") -> DataFrame:
    """``(keys..., lag, autocorrelacao, banda_95, banda_99)`` at every lag
    1..n of each whole series (FFT per series, no lag pairs); flat bands
    z/sqrt(n); NULL autocorrelation for a constant series."""
    df, gk = _keyed(series, keys)
    out_schema = T.StructType(_schema_fields(df, gk) + [
        T.StructField("lag", T.IntegerType()), T.StructField("autocorrelacao", T.DoubleType()),
        T.StructField("banda_95", T.DoubleType()), T.StructField("banda_99", T.DoubleType()),
    ])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        y = pdf[value].to_numpy(dtype=float)
        n = len(y)
        r = tsm.correlogram(y)
        out = pd.DataFrame({
            "lag": np.arange(1, n + 1, dtype="int32"),
            "autocorrelacao": r,
            "banda_95": tsm.Z95 / math.sqrt(n),
            "banda_99": tsm.Z99 / math.sqrt(n),
        })
        for k in gk:
            out.insert(0, k, pdf[k].iloc[0])
        return out[[*gk, "lag", "autocorrelacao", "banda_95", "banda_99"]]

    res = df.select(*gk, "pos", value).transform(_spread(gk)).groupBy(*gk).applyInPandas(_shipped(run), out_schema)
    return res.drop(SERIES_KEY) if not keys else res


def adf_test(series: DataFrame, status: DataFrame | None, keys: Sequence[str] = (), value: str = "saldo", alpha: float = 0.05) -> DataFrame:
    """``(keys..., estatistica, p_valor, lags, observacoes, estacionaria,
    status)`` per series.  ``status`` holds ``(keys..., status)``; a series
    not 'ok' gets that status and NULL results."""
    df, gk = _keyed(series, keys)
    if status is not None:
        st = status.select(*keys, "status") if keys else status.select("status").withColumn(SERIES_KEY, F.lit("nacional"))
        df = df.join(counted_broadcast(st), gk, "left")
    else:
        df = df.withColumn("status", F.lit("ok"))
    out_schema = T.StructType(_schema_fields(df, gk) + [
        T.StructField("estatistica", T.DoubleType()), T.StructField("p_valor", T.DoubleType()),
        T.StructField("lags", T.IntegerType()), T.StructField("observacoes", T.IntegerType()),
        T.StructField("estacionaria", T.BooleanType()), T.StructField("status", T.StringType()),
    ])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        st = pdf["status"].iloc[0]
        row = {k: pdf[k].iloc[0] for k in gk}
        if st == "ok":
            r = tsm.adf(pdf[value].to_numpy(dtype=float))
            row.update(r)
            row["estacionaria"] = None if r["p_valor"] is None else bool(r["p_valor"] <= alpha)
            st = "degenerada" if r["p_valor"] is None else st
        else:
            row.update({"estatistica": None, "p_valor": None, "lags": None, "observacoes": None, "estacionaria": None})
        row["status"] = st if st is not None else "ok"
        out = pd.DataFrame([row])
        out["lags"] = out["lags"].astype("Int32")
        out["observacoes"] = out["observacoes"].astype("Int32")
        out["estacionaria"] = out["estacionaria"].astype("boolean")
        return out[[*gk, "estatistica", "p_valor", "lags", "observacoes", "estacionaria", "status"]]

    res = df.select(*gk, "pos", value, "status").transform(_spread(gk)).groupBy(*gk).applyInPandas(_shipped(run), out_schema)
    return res.drop(SERIES_KEY) if not keys else res
