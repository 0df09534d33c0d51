"""Monthly balance series, their diagnostics and seasonal ARIMA forecasts.

Two families of series:

* the national series: the pre-aggregated old-layout history stacked with
  the new-layout monthly balance (``consolidated_series``);
* one series per state, zero-filled over a common span so every state has
  the same months (``state_series``).

Spark reduces the movements to monthly rows first; everything downstream
works on those rows (one per series and month), with windows partitioned by
the series key and per-series NumPy kernels for the model fits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake.functions.parsing import to_period
from laborlake.operators import forecast, series
from laborlake.operators.aggregate import monthly_balance
from laborlake.plans.reports import balance_by_state
from laborlake.session import materialize

DATE = "data_movimentacao"
HORIZON = 35
BACKTEST = (130, 149)


def history_balance(history: DataFrame) -> DataFrame:
    """Pre-aggregated history rows with their text date read as a date
    (an unreadable date fails the job)."""
    return history.select(to_period(F.col(DATE)).alias(DATE), F.col("saldo").cast("bigint"), F.col("unnamed_0"))


def new_balance(fact_counts: DataFrame) -> DataFrame:
    """Monthly balance of the new layout without its NULL-month row."""
    return monthly_balance(fact_counts).where(F.col(DATE).isNotNull())


def consolidated_series(history: DataFrame, fact_counts: DataFrame) -> DataFrame:
    """``(pos, data_movimentacao, saldo, origem)``: history first within a
    date (by its index column), then the new layout."""
    return series.consolidate(history_balance(history), new_balance(fact_counts), "historico", "novo", "unnamed_0")


def state_series(bronze: DataFrame) -> DataFrame:
    """Zero-filled state series ``(uf, data_movimentacao, pos, admissoes,
    desligamentos, saldo, preenchido)``.  The state-month totals are read
    twice (span and values), so they are checkpointed first: one scan of the
    movements feeds both."""
    return series.zero_fill(materialize(balance_by_state(bronze)), "uf")


def national_status(national: DataFrame) -> DataFrame:
    return series.quality_status(national, [])


def state_status(states: DataFrame) -> DataFrame:
    return series.quality_status(states, ["uf"])


def named_series(national: DataFrame, states: DataFrame) -> DataFrame:
    """National and state series in one frame keyed by ``serie`` ('nacional'
    or the state code as text)."""
    n = national.select(F.lit("nacional").alias("serie"), "pos", DATE, "saldo")
    s = states.select(F.col("uf").cast("string").alias("serie"), "pos", DATE, "saldo")
    return n.unionByName(s)


def series_quality_report(national: DataFrame, by_state: DataFrame, states: DataFrame) -> DataFrame:
    """Status of the national series, of each raw state series (serie = uf)
    and of each zero-filled state series (serie = 'z' + uf)."""
    frames = [
        national.select(F.lit("nacional").alias("serie"), DATE, "saldo"),
        by_state.select(F.col("uf").cast("string").alias("serie"), DATE, "saldo"),
        states.select(F.concat(F.lit("z"), F.col("uf").cast("string")).alias("serie"), DATE, "saldo"),
    ]
    stacked = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return series.quality_status(stacked, ["serie"])


def sarima_backtest(national: DataFrame, start: int = BACKTEST[0], end: int = BACKTEST[1]) -> DataFrame:
    """Dynamic in-sample predictions at positions ``start..end`` from a fit
    on the whole series, next to the observed balance."""
    fits = forecast.sarima_fit(national, national_status(national))
    pred = forecast.sarima_predict(national, fits, [], start=start, end=end)
    obs = national.select("pos", DATE, "saldo")
    return pred.join(obs, "pos", "left").select("pos", DATE, "saldo", "previsao")


def sarima_holdout_backtest(national: DataFrame, start: int = BACKTEST[0], end: int = BACKTEST[1]) -> DataFrame:
    """A true holdout: coefficients fitted only on positions before
    ``start``, dynamic predictions for ``start..end``, with the error of
    each prediction.  Unlike :func:`sarima_backtest`, no observation the
    prediction is scored on has informed the fit."""
    train = national.where(F.col("pos") < start)
    fits = forecast.sarima_fit(train, national_status(train))
    pred = forecast.sarima_predict(national, fits, [], start=start, end=end)
    obs = national.select("pos", DATE, "saldo")
    return pred.join(obs, "pos", "left").select(
        "pos", DATE, "saldo", "previsao", (F.col("saldo") - F.col("previsao")).alias("erro")
    )


def _dated(pred: DataFrame, observed: DataFrame, axis: DataFrame, keys: list[str]) -> DataFrame:
    """Attach the series' date to each predicted position, the future axis'
    date beyond the data."""
    obs = observed.select(*keys, "pos", F.col(DATE).alias("_obs_date"))
    fut = axis.select(*keys, "pos", F.col(DATE).alias("_fut_date"))
    return pred.join(obs, [*keys, "pos"], "left").join(fut, [*keys, "pos"], "left").withColumn(
        DATE, F.coalesce("_obs_date", "_fut_date")
    ).drop("_obs_date", "_fut_date")


def sarima_forecast(national: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Dynamic predictions from n-3 to n+horizon-1, dated."""
    status = national_status(national)
    pred = forecast.sarima_fit_predict(national, status, [], start_offset=-3, end_offset=horizon - 1)
    pred = pred.where(F.col("status") == "ok").drop("status")
    axis = series.future_axis(national, [], horizon)
    return _dated(pred, national, axis, []).select("pos", DATE, "previsao")


def forecast_report(national: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Actual and forecast balance on one axis running ``horizon`` months
    past the data, ordered by position."""
    fc = sarima_forecast(national, horizon).select("pos", "previsao")
    axis = series.future_axis(national, [], horizon).select("pos", DATE, F.lit(None).cast("bigint").alias("saldo"))
    rows = national.select("pos", DATE, "saldo").unionByName(axis)
    return rows.join(fc, "pos", "left").select("pos", DATE, "saldo", "previsao").orderBy("pos")


def forecast_by_state(states: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Per state: observed rows and ``horizon`` future rows with the
    forecast from n-3 on, fitted independently per state."""
    status = state_status(states)
    pred = forecast.sarima_fit_predict(states, status, ["uf"], start_offset=-3, end_offset=horizon - 1)
    axis = series.future_axis(states, ["uf"], horizon).select("uf", "pos", DATE, F.lit(None).cast("bigint").alias("saldo"))
    rows = states.select("uf", "pos", DATE, "saldo").unionByName(axis)
    joined = rows.join(pred.select("uf", "pos", "previsao"), ["uf", "pos"], "left").join(status.select("uf", "status"), "uf", "left")
    return joined.select(
        "uf", "pos", DATE, "saldo", F.when(F.col("status") == "ok", F.col("previsao")).alias("previsao"), "status"
    )
