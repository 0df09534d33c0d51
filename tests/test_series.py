"""Series operators on small made-up series, including odd ones."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from laborlake.operators import diagnostics, forecast, series
from laborlake.operators.survivors import dedup_by_key

D = datetime.date


def months(start_year, start_month, n):
    out = []
    y, m = start_year, start_month
    for _ in range(n):
        out.append(D(y, m, 1))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def test_seasonal_difference_law(spark):
    rows = [(i, d, i + 1) for i, d in enumerate(months(2020, 1, 24))]
    df = spark.createDataFrame(rows, "pos int, data_movimentacao date, saldo bigint")
    got = [r["diferenca"] for r in series.seasonal_difference(df).orderBy("pos").collect()]
    assert got == [None] * 12 + [12] * 12


def test_future_axis_law(spark):
    rows = [(i, d, 0) for i, d in enumerate(months(2021, 7, 24))]
    df = spark.createDataFrame(rows, "pos int, data_movimentacao date, saldo bigint").withColumn("serie", F.lit("x"))
    axis = series.future_axis(df, ["serie"], 35).orderBy("passo").collect()
    assert len(axis) == 35
    assert axis[0]["data_movimentacao"] == D(2023, 7, 1) and axis[-1]["data_movimentacao"] == D(2026, 5, 1)
    assert axis[0]["pos"] == 24


def test_quality_status_per_kind(spark):
    rows = []
    rows += [("ok", d, int(v)) for d, v in zip(months(2020, 1, 30), np.arange(30) % 7)]
    rows += [("curta", d, i) for i, d in enumerate(months(2020, 1, 10))]
    rows += [("constante", d, 5) for d in months(2020, 1, 30)]
    gap = months(2020, 1, 30)
    rows += [("lacuna", d, i) for i, d in enumerate(gap) if i != 4]
    rows += [("repetida", d, i) for i, d in enumerate(months(2020, 1, 30))] + [("repetida", D(2020, 3, 1), 9)]
    df = spark.createDataFrame(rows, "serie string, data_movimentacao date, saldo bigint")
    got = {r["serie"]: (r["status"], r["repetidos"], r["faltando"]) for r in series.quality_status(df, ["serie"]).collect()}
    assert got["ok"] == ("ok", 0, 0)
    assert got["curta"][0] == "curta"
    assert got["constante"][0] == "constante"
    assert got["lacuna"] == ("lacuna", 0, 1)
    assert got["repetida"] == ("repetida", 1, 0)


def test_zero_fill_common_span(spark):
    rows = [(1, D(2020, 1, 1), 1, 0, 1), (1, D(2020, 3, 1), 0, 1, -1), (2, D(2020, 2, 1), 2, 0, 2)]
    df = spark.createDataFrame(rows, "uf bigint, data_movimentacao date, admissoes bigint, desligamentos bigint, saldo bigint")
    got = sorted(tuple(r) for r in series.zero_fill(df, "uf").collect())
    assert len(got) == 6
    assert (1, D(2020, 2, 1), 1, 0, 0, 0, True) in got
    assert (2, D(2020, 3, 1), 2, 0, 0, 0, True) in got
    assert (2, D(2020, 2, 1), 1, 2, 0, 2, False) in got


def test_seasonal_naive_matches_recursion(spark):
    rng = np.random.default_rng(2)
    y = rng.integers(-50, 50, size=40)
    rows = [(7, i, d, int(v)) for i, (d, v) in enumerate(zip(months(2019, 1, 40), y))]
    df = spark.createDataFrame(rows, "uf bigint, pos int, data_movimentacao date, saldo bigint")
    got = {r["pos"]: r["previsao"] for r in series.seasonal_naive_forecast(df, ["uf"]).collect()}
    z = list(y[:37])
    for t in range(37, 40 + 35):
        z.append(z[t - 1] + z[t - 12] - z[t - 13])
    assert got == {t: int(z[t]) for t in range(37, 75)}


def test_dedup_takes_smallest_whole_tuple_nulls_first(spark):
    rows = [(1, "B", 1), (1, "A", 2), (1, "A", 3), (2, None, 9), (2, "A", 1), (None, "C", 1), (None, "B", 5)]
    df = spark.createDataFrame(rows, "k bigint, a string, b bigint")
    got = {r["k"]: (r["a"], r["b"]) for r in dedup_by_key(df, "k", ["a", "b"]).collect()}
    assert got == {1: ("A", 2), 2: (None, 9), None: ("B", 5)}


def test_diagnostics_skip_series_that_are_not_ok(spark):
    good = [(1, i, d, int(v)) for i, (d, v) in enumerate(zip(months(2018, 1, 48), np.random.default_rng(1).integers(-9, 9, 48)))]
    flat = [(2, i, d, 3) for i, d in enumerate(months(2018, 1, 48))]
    df = spark.createDataFrame(good + flat, "uf bigint, pos int, data_movimentacao date, saldo bigint")
    status = series.quality_status(df, ["uf"])
    adf = {r["uf"]: r for r in diagnostics.adf_test(df, status, ["uf"]).collect()}
    assert adf[1]["status"] == "ok" and adf[1]["estatistica"] is not None
    assert adf[2]["status"] == "constante" and adf[2]["estatistica"] is None
    acf = diagnostics.acf_with_bands(df, ["uf"]).where("uf = 2").collect()
    assert acf and all(r["acf"] is None and r["banda"] is None for r in acf)
    fc = {r["uf"]: r for r in forecast.sarima_fit(df, status, ["uf"]).collect()}
    assert fc[1]["status"] == "ok" and fc[2]["status"] == "constante" and fc[2]["phi"] is None


def test_partial_autocorrelations_solve_yule_walker(spark):
    known = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8]
    series = {1: known, 2: [7] * 12, 3: [4], 4: [(i * i * 7) % 31 for i in range(150)]}
    rows = [(k, i, v) for k, values in series.items() for i, v in enumerate(values)]
    df = diagnostics.pacf_band(spark.createDataFrame(rows, "uf bigint, pos int, saldo bigint"), ["uf"], skip=0)
    assert "Python" not in df._jdf.queryExecution().toString() and "InPandas" not in df._jdf.queryExecution().toString()
    got = {(r["uf"], r["lag"]): (r["pacf"], r["banda"]) for r in df.collect()}
    assert [got[1, k][0] for k in (1, 2, 3)] == pytest.approx([-0.077044, -0.094547, 0.262770], abs=1e-6)
    assert [got[2, k][0] for k in range(6)] == [1.0] + [None] * 5
    assert {k: v for k, v in got.items() if k[0] == 3} == {(3, 0): (1.0, 0.0)}
    y = np.array(series[4]) - np.mean(series[4])
    r = np.array([y[k:] @ y[: len(y) - k] for k in range(41)]) / (y @ y)
    for k in range(1, 41):
        last = np.linalg.solve([[r[abs(i - j)] for j in range(k)] for i in range(k)], r[1 : k + 1])[-1]
        assert got[4, k] == pytest.approx((last, 1.959964 / len(y) ** 0.5), abs=1e-6)
    assert len([k for k in got if k[0] == 4]) == 41


def test_holdout_backtest_ignores_scored_months(spark):
    from laborlake.plans.forecasting import sarima_holdout_backtest

    rng = np.random.default_rng(4)
    y = np.cumsum(rng.normal(size=60)).round() * 10
    rows = [(i, d, int(v)) for i, (d, v) in enumerate(zip(months(2015, 1, 60), y))]
    df = spark.createDataFrame(rows, "pos int, data_movimentacao date, saldo bigint")
    base = {r["pos"]: r["previsao"] for r in sarima_holdout_backtest(df, 40, 49).collect()}
    changed = [(p, d, s * 3 if p >= 40 else s) for p, d, s in rows]
    df2 = spark.createDataFrame(changed, "pos int, data_movimentacao date, saldo bigint")
    after = {r["pos"]: r["previsao"] for r in sarima_holdout_backtest(df2, 40, 49).collect()}
    assert sorted(base) == list(range(40, 50))
    assert all(abs(base[p] - after[p]) < 1e-6 * max(1.0, abs(base[p])) for p in base)


def test_state_fits_reach_the_best_of_random_starts(spark, sf001):
    import math

    from laborlake import jobs
    from laborlake.operators import sarima_math as sm

    states = jobs._states(spark, sf001).where("uf IN (21, 33)").toPandas()
    rng = np.random.default_rng(9)
    for _, g in states.groupby("uf"):
        y = g.sort_values("pos")["saldo"].to_numpy(float)
        w = sm.difference(y)
        got = sm.fit(y)["loglik"]

        def obj(u):
            ll = sm.loglik(sm._to_params(u), w)[0]
            return -ll if np.isfinite(ll) else 1e300

        best = got
        for _ in range(8):
            best = max(best, -sm._nelder_mead(obj, rng.normal(scale=1.5, size=4))[1])
        assert got >= best - 1e-4 * abs(best)
        assert math.isfinite(got)


def test_occupation_naive_forecast_matches_recursion(spark, sf0001):
    from laborlake import jobs

    got = jobs.seasonal_naive_forecast_by_occupation(spark, sf0001)
    fact = jobs.fact_counts(spark, sf0001).where("data_movimentacao IS NOT NULL AND ocupacao_id IS NOT NULL")
    months_all = sorted({r[0] for r in fact.select("data_movimentacao").distinct().collect()})
    span = months(months_all[0].year, months_all[0].month, (months_all[-1].year - months_all[0].year) * 12 + months_all[-1].month - months_all[0].month + 1)
    some = [r[0] for r in fact.groupBy("ocupacao_id").count().orderBy(F.desc("count"), "ocupacao_id").limit(3).collect()]
    totals = {}
    for r in fact.where(F.col("ocupacao_id").isin(some)).groupBy("ocupacao_id", "data_movimentacao").agg(F.sum(F.col("admissoes") - F.col("desligamentos")).alias("s")).collect():
        totals[(r[0], r[1])] = r[2]
    rows = {(r["ocupacao_id"], r["pos"]): r["previsao"] for r in got.where(F.col("ocupacao_id").isin(some)).collect()}
    n = len(span)
    for occ in some:
        z = [totals.get((occ, d), 0) for d in span[: n - 3]]
        for t in range(n - 3, n + 35):
            z.append(z[t - 1] + z[t - 12] - z[t - 13])
        assert {t: rows[(occ, t)] for t in range(n - 3, n + 35)} == {t: z[t] for t in range(n - 3, n + 35)}
