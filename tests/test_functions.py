"""Column functions: locale numbers, months, folding and the hire rule,
under ANSI mode on and off."""

import datetime

import pytest

from laborlake.functions import (
    ascii_fold,
    ascii_fold_text,
    hire_flag,
    parse_decimal_comma,
    parse_decimal_comma_int,
    parse_year_month,
    to_period,
)


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    prev = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", prev)


NUMBERS = [
    ("1500,50", 1500.5, 1500),
    ("37,50", 37.5, 37),
    (",50", 0.5, 0),
    ("-7,9", -7.9, -7),
    ("2000", 2000.0, 2000),
    (" 1500,00", 1500.0, 1500),
    ("44.00", 44.0, 44),
    ("1.234,56", None, None),
    ("1500,00,00", None, None),
    ("abc", None, None),
    ("-", None, None),
    ("NaN", None, None),
    ("1e2", None, None),
    ("", None, None),
    ("   ", None, None),
    (None, None, None),
]


def test_decimal_comma(spark, ansi):
    df = spark.createDataFrame([(t,) for t, _, _ in NUMBERS], "t string")
    got = df.select("t", parse_decimal_comma("t").alias("d"), parse_decimal_comma_int("t").alias("i")).collect()
    expected = {t: (d, i) for t, d, i in NUMBERS}
    for r in got:
        assert (r["d"], r["i"]) == expected[r["t"]], r


def test_year_month(spark, ansi):
    df = spark.createDataFrame([(202001,), (202013,), (20201,), (202312,), (None,), (202000,)], "v bigint")
    got = {r["v"]: r["d"] for r in df.select("v", parse_year_month("v").alias("d")).collect()}
    assert got == {
        202001: datetime.date(2020, 1, 1),
        202013: None,
        20201: None,
        202312: datetime.date(2023, 12, 1),
        None: None,
        202000: None,
    }


def test_year_month_text_input(spark, ansi):
    df = spark.createDataFrame([("202105",), ("2021-05",)], "v string")
    got = [r["d"] for r in df.select(parse_year_month("v").alias("d")).collect()]
    assert got == [datetime.date(2021, 5, 1), None]


def test_hire_flag_counts_everything_else_as_separation(spark, ansi):
    df = spark.createDataFrame([(1,), (-1,), (0,), (None,)], "s bigint")
    got = [r["h"] for r in df.select(hire_flag("s").alias("h")).collect()]
    assert got == [1, 0, 0, 0]


def test_ascii_fold(spark):
    # made-up labels for the test
    cases = {
        "São Paulo": "Sao Paulo",
        "Ação Çedilha": "Acao Cedilha",
        "Nº 1ª – x": "No 1a - x",
        "  espaços  ": "  espacos  ",
        "Straße": "Straße",
        "ÁÉÍÓÚ âêô ü": "AEIOU aeo u",
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r["t"]: r["f"] for r in df.select("t", ascii_fold("t").alias("f")).collect()}
    for k, v in cases.items():
        assert got[k] == v
        assert ascii_fold_text(k) == v
    assert got[None] is None


def test_ascii_fold_is_idempotent(spark):
    df = spark.createDataFrame([("Pilá Peçarei Reisãmi º ª –",)], "t string")
    once = df.select(ascii_fold("t").alias("t"))
    twice = once.select(ascii_fold("t").alias("t"))
    assert once.first()["t"] == twice.first()["t"]


def test_to_period_reads_dates_and_rejects_garbage(spark):
    df = spark.createDataFrame([("2010-01-01",), ("2010-02-01 00:00:00",)], "t string")
    assert [r["d"] for r in df.select(to_period("t").alias("d")).collect()] == [datetime.date(2010, 1, 1), datetime.date(2010, 2, 1)]
    bad = spark.createDataFrame([("janeiro",)], "t string")
    with pytest.raises(Exception):
        bad.select(to_period("t")).collect()
