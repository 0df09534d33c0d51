"""Rows, files and series that are easy to lose, and writes that must land
where they are told. All rows are made up for the tests."""

import datetime
import os
import time

import pytest
from pyspark.sql import functions as F

from laborlake import jobs
from laborlake.operators import diagnostics, forecast, series
from laborlake.operators.codebook import Codebook, build_codebook
from laborlake.plans import forecasting, star
from laborlake.streaming import fact_stream


def months(n, first=datetime.date(2010, 1, 1)):
    return [datetime.date(first.year + (first.month - 1 + k) // 12, (first.month - 1 + k) % 12 + 1, 1) for k in range(n)]


def monthly(spark, values, uf=11):
    rows = [(uf, k, d, int(v)) for k, (d, v) in enumerate(zip(months(len(values)), values))]
    return spark.createDataFrame(rows, "uf bigint, pos int, data_movimentacao date, saldo bigint")


def seasonal(n):
    return [100 + 10 * (k % 12) + (k * k * 7919) % 37 for k in range(n)]


def test_old_movement_files_are_streamed(spark, sf0001, tmp_path):
    bronze = jobs.bronze(spark, sf0001).limit(50)
    watched = tmp_path / "watched"
    for days in (0, 30):
        before = set(watched.glob("*.parquet")) if watched.exists() else set()
        bronze.coalesce(1).write.mode("append").parquet(str(watched))
        for path in set(watched.glob("*.parquet")) - before:
            when = time.time() - days * 86400
            os.utime(path, (when, when))
        table = fact_stream.stream_monthly_balance(spark, str(watched), bronze.schema, str(tmp_path / "store"), str(tmp_path / "progress"))
    assert table.agg(F.sum("movimentacoes")).first()[0] == 100


def test_a_rebuild_leaves_no_old_partition(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, part string")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        star.write_partitioned(rows, str(tmp_path / "t"), ["part"])
        star.write_partitioned(rows.where("n = 1"), str(tmp_path / "t"), ["part"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r["n"] for r in spark.read.parquet(str(tmp_path / "t")).collect()] == [1]


def test_labels_follow_the_workbook_files(spark, tmp_path):
    path = str(tmp_path / "layout")

    def label(text):
        rows = [("base.xlsx", "uf", 2, "11", text)]
        spark.createDataFrame(rows, "arquivo string, aba string, linha long, codigo string, descricao string").coalesce(1).write.parquet(str(tmp_path / text))
        os.makedirs(path, exist_ok=True)
        (part,) = (tmp_path / text).glob("part-*.parquet")
        os.replace(part, os.path.join(path, "rows.parquet"))
        return Codebook(build_codebook(spark.read.parquet(path))).df.first()["rotulo"]

    assert [label("Before"), label("After")] == ["Before", "After"]


def test_a_degenerate_series_does_not_stop_the_others(spark):
    both = monthly(spark, [0] * 39 + [5], 11).unionAll(monthly(spark, seasonal(60), 12))
    got = {r["uf"]: r for r in diagnostics.adf_test(both, None, keys=["uf"]).collect()}
    assert got[11]["status"] == "degenerada" and got[11]["p_valor"] is None
    assert got[12]["status"] == "ok" and 0 <= got[12]["p_valor"] <= 1


def test_a_backtest_beyond_a_series_has_no_rows(spark):
    national = monthly(spark, seasonal(100)).drop("uf")
    fits = forecast.sarima_fit(national)
    assert forecast.sarima_predict(national, fits, start=130, end=149).count() == 0
    assert [r["pos"] for r in forecast.sarima_predict(national, fits, start=95, end=149).orderBy("pos").collect()] == [95, 96, 97, 98, 99]


def test_short_series_and_null_keys_keep_their_forecast_rows(spark):
    rows = monthly(spark, [12 * k for k in range(15)], 1).unionAll(monthly(spark, [12 * k for k in range(20)], None))
    got = series.seasonal_naive_forecast(rows, ["uf"]).collect()
    short = [r["previsao"] for r in got if r["uf"] == 1]
    # without a key: 12 more each month, so 144 more than a year before
    unkeyed = {r["pos"]: r["previsao"] for r in got if r["uf"] is None}
    assert short == [None] * 38
    assert unkeyed == {t: 12 * t for t in range(17, 55)}


def test_forecast_report_joins_past_and_future(spark):
    national = monthly(spark, seasonal(60)).drop("uf").withColumn("origem", F.lit("novo"))
    rows = forecasting.forecast_report(national).orderBy("pos").collect()
    assert [r["pos"] for r in rows] == list(range(95))
    assert [r["saldo"] for r in rows] == seasonal(60) + [None] * 35
    assert [r["pos"] for r in rows if r["previsao"] is not None][0] == 57
    assert [r["data_movimentacao"] for r in rows] == months(95)


def test_star_reports_write_no_star(spark, sf0001, monkeypatch):
    def refuse(*args, **kwargs):
        raise AssertionError("a report wrote the star")

    monkeypatch.setattr(star, "write_partitioned", refuse)
    total = jobs.bronze(spark, sf0001).count()
    for report in (jobs.star_state_month, jobs.star_section_year):
        assert report(spark, sf0001).agg(F.sum("movimentacoes")).first()[0] == total
