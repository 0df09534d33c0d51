"""Monthly series as long DataFrames: ``(keys..., data_movimentacao, pos, saldo)``.

Many series live in one DataFrame, one per key value (state, occupation...);
``keys=[]`` is the single national series.  Positions are explicit, so
positional operations (lags, slices, tails) are windows partitioned by the
series key over already-aggregated monthly rows: a series holds one row per
month, whatever the size of the data behind it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DATE = "data_movimentacao"


def one_month() -> Column:
    return F.expr("INTERVAL 1 MONTH")


def _w(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def index_series(df: DataFrame, keys: Sequence[str] = (), order: Sequence[Column | str] = (DATE,)) -> DataFrame:
    """Add ``pos``: the 0-based rank of each row in its series by ``order``."""
    w = _w(keys).orderBy(*order)
    return df.withColumn("pos", (F.row_number().over(w) - 1).cast("int"))


def consolidate(old: DataFrame, new: DataFrame, old_label: str, new_label: str, old_order: Column | str | None = None) -> DataFrame:
    """Stack an old-layout and a new-layout monthly balance into one national
    series: ``(pos, data_movimentacao, saldo, origem)``.

    A bag union by column name: a month on both sides gives two rows, nothing
    is deduplicated or gap-filled.  Within one date the old side comes first
    (ordered by ``old_order`` when given)."""
    o = old.select(
        F.col(DATE),
        F.col("saldo").cast("bigint").alias("saldo"),
        F.lit(old_label).alias("origem"),
        F.lit(0).alias("_side"),
        (F.col(old_order) if isinstance(old_order, str) else (old_order if old_order is not None else F.lit(0))).cast("bigint").alias("_ord"),
    )
    n = new.select(F.col(DATE), F.col("saldo").cast("bigint"), F.lit(new_label).alias("origem"), F.lit(1).alias("_side"), F.lit(0).cast("bigint").alias("_ord"))
    stacked = o.unionByName(n)
    indexed = index_series(stacked, [], [DATE, "_side", "_ord"])
    return indexed.select("pos", DATE, "saldo", "origem")


def seasonal_difference(series: DataFrame, keys: Sequence[str] = (), lag: int = 12, value: str = "saldo") -> DataFrame:
    """``diferenca = value - value of the row lag positions back`` (by row,
    not by calendar); NULL for the first ``lag`` rows of each series."""
    w = _w(keys).orderBy("pos")
    return series.withColumn("diferenca", (F.col(value) - F.lag(value, lag).over(w)).cast("bigint"))


def zero_fill(by_key: DataFrame, key: str, measures: Sequence[str] = ("admissoes", "desligamentos", "saldo")) -> DataFrame:
    """Complete every series over one common span of months, from the
    earliest to the latest month over all series; added months carry zeros
    and ``preenchido = true``.  ``pos`` is the month's place in the span.

    The span is one row, broadcast to the distinct keys; each key's months are
    generated with ``sequence`` and joined back on (key, month).  NULL is a key
    like any other."""
    span = by_key.agg(F.min(DATE).alias("lo"), F.max(DATE).alias("hi"))
    months = by_key.select(key).distinct().join(F.broadcast(span)).select(key, "lo", F.explode(F.sequence("lo", "hi", one_month())).alias(DATE))
    known = by_key.select(F.col(key).alias("_key"), F.col(DATE).alias("_month"), *measures)
    joined = months.join(known, F.col(key).eqNullSafe(F.col("_key")) & (F.col(DATE) == F.col("_month")), "left")
    filled = [F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures]
    return joined.select(
        key,
        DATE,
        F.months_between(F.col(DATE), F.col("lo")).cast("int").alias("pos"),
        *filled,
        F.col(measures[0]).isNull().alias("preenchido"),
    )


def tail_rows(series: DataFrame, keys: Sequence[str], n: int = 5) -> DataFrame:
    """The ``n`` rows with the highest ``pos`` of each series."""
    w = _w(keys).orderBy(F.col("pos").desc())
    return series.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= n).drop("_rk")


def future_axis(series: DataFrame, keys: Sequence[str], horizon: int = 35) -> DataFrame:
    """The ``horizon`` months after each series' last month:
    ``(keys..., passo, pos, data_movimentacao)``."""
    last = series.groupBy(*keys).agg(F.max(DATE).alias("_last"), F.max("pos").alias("_m"))
    steps = last.select(*keys, "_last", "_m", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("passo"))
    return steps.select(
        *keys,
        F.col("passo").cast("int"),
        (F.col("_m") + F.col("passo")).cast("int").alias("pos"),
        F.add_months(F.col("_last"), F.col("passo")).alias(DATE),
    )


def quality_status(series: DataFrame, keys: Sequence[str], min_length: int = 26, value: str = "saldo") -> DataFrame:
    """Whether diagnostics and forecasts may run on each series.

    ``n`` rows, first and last month, ``repetidos`` = months occurring more
    than once, ``faltando`` = months between first and last with no row, and
    ``status``: 'repetida', 'lacuna', 'curta' (n < min_length), 'constante'
    (all values equal) or 'ok', the first that applies.  Two aggregation
    levels (per month, then per series) over monthly rows."""
    per_month = series.groupBy(*keys, DATE).agg(
        F.count(F.lit(1)).alias("_c"), F.min(value).alias("_lo"), F.max(value).alias("_hi"), F.count(value).alias("_nv")
    )
    s = per_month.groupBy(*keys).agg(
        F.sum("_c").cast("bigint").alias("n"),
        F.min(DATE).alias("primeiro"),
        F.max(DATE).alias("ultimo"),
        F.sum(F.when(F.col("_c") > 1, 1).otherwise(0)).cast("bigint").alias("repetidos"),
        F.count(DATE).alias("_months"),
        F.min("_lo").alias("_lo"),
        F.max("_hi").alias("_hi"),
    )
    span = (F.months_between(F.col("ultimo"), F.col("primeiro")).cast("bigint") + 1)
    s = s.withColumn("faltando", F.coalesce(span - F.col("_months"), F.lit(0)).cast("bigint"))
    status = (
        F.when(F.col("repetidos") > 0, "repetida")
        .when(F.col("faltando") > 0, "lacuna")
        .when(F.col("n") < min_length, "curta")
        .when(F.col("_lo").eqNullSafe(F.col("_hi")), "constante")
        .otherwise("ok")
    )
    return s.select(*keys, "n", "primeiro", "ultimo", "repetidos", "faltando", status.alias("status"))


def seasonal_naive_forecast(series: DataFrame, keys: Sequence[str], start_offset: int = -3, end_offset: int = 34, period: int = 12) -> DataFrame:
    """Dynamic prediction of the seasonal ARIMA (1,1,1)(1,1,1,12) with all
    coefficients zero, in closed form.

    With the differenced series predicted as zero from ``start`` on, the
    year-on-year change stays at its last observed value
    D = y[start-1] - y[start-1-period]; so the prediction at t is
    y[b] + k*D with k = ceil((t - start + 1) / period) and b = t - k*period,
    the last observed position of the same season.  This is an equi-join of
    the predicted positions to the observed ones - no recursion.

    A series too short to show a year-on-year change before ``start`` keeps its
    rows, with a NULL ``previsao``.  NULL is a key like any other."""
    n = series.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.max(DATE).alias("_last"))
    start = F.col("_n") + start_offset
    targets = n.select(
        *keys, "_n", "_last", start.alias("_start"), F.explode(F.sequence(F.greatest(start, F.lit(0)), F.col("_n") + end_offset)).alias("t")
    )
    k = F.ceil((F.col("t") - F.col("_start") + 1) / F.lit(period)).cast("int")
    targets = targets.withColumn("_k", k).withColumn("_b", F.col("t") - F.col("_k") * period)
    targets = targets.withColumn("_lp", F.col("_start") - 1).withColumn("_pp", F.col("_start") - 1 - period)

    def values(pos_name: str, value_name: str, date_name: str | None = None) -> DataFrame:
        cols = [*keys, F.col("pos").alias(pos_name), F.col("saldo").alias(value_name)]
        if date_name:
            cols.append(F.col(DATE).alias(date_name))
        return series.select(*cols)

    def observed(rows: DataFrame, at: str, side: DataFrame) -> DataFrame:
        right = side.withColumnsRenamed({k: f"_r_{k}" for k in [*keys, at]})
        same = F.col(at) == F.col(f"_r_{at}")
        for key in keys:
            same = same & F.col(key).eqNullSafe(F.col(f"_r_{key}"))
        return rows.join(right, same, "left").drop(*[f"_r_{k}" for k in [*keys, at]])

    out = observed(targets, "_b", values("_b", "_y"))
    out = observed(out, "_lp", values("_lp", "_ly"))
    out = observed(out, "_pp", values("_pp", "_py"))
    out = observed(out, "t", values("t", "_obs", "_date"))
    date = F.coalesce(F.col("_date"), F.add_months(F.col("_last"), (F.col("t") - F.col("_n") + 1).cast("int")))
    return out.select(
        *keys,
        F.col("t").cast("int").alias("pos"),
        date.alias(DATE),
        F.when(F.col("_start") > period, F.col("_y") + F.col("_k") * (F.col("_ly") - F.col("_py"))).cast("bigint").alias("previsao"),
    )
