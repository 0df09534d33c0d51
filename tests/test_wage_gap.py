"""The adjusted gap against a fit with one column per group."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from laborlake import jobs
from laborlake.functions.parsing import parse_decimal_comma, parse_decimal_comma_int, parse_year_month
from laborlake.plans.wage_gap import hiring_wage_gap


def fitted(rows):
    y = np.array([math.log(r["s"]) for r in rows])
    woman = np.array([float(r["sexo"] == 3) for r in rows])
    cells = sorted({str((r["cbo2002ocupacao"], r["graudeinstrucao"])) for r in rows})
    at = {c: i for i, c in enumerate(cells)}
    others = np.zeros((len(rows), len(cells) + 2))
    for i, r in enumerate(rows):
        others[i, at[str((r["cbo2002ocupacao"], r["graudeinstrucao"]))]] = 1
        others[i, -2:] = r["idade"], r["h"]
    left = woman - others @ np.linalg.lstsq(others, woman, rcond=None)[0]
    raw = y[woman == 1].mean() - y[woman == 0].mean() if 0 < woman.sum() < len(rows) else None
    return len(rows), raw, left @ y / (left @ left) if left @ left > 1e-9 else None


def compared(bronze):
    rows = bronze.where("saldomovimentacao = 1 and sexo in (1, 3) and idade is not null").select(
        "*", parse_decimal_comma("salario").alias("s"), parse_decimal_comma_int("horascontratuais").alias("h"),
        F.year(parse_year_month("competenciamov")).alias("year"),
    )
    by_year = {}
    for r in rows.where("s > 0 and s != 999999.99 and h is not null and year is not null").collect():
        by_year.setdefault(r["year"], []).append(r)
    return {year: fitted(rows) for year, rows in by_year.items()}


@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
def test_gap_equals_the_full_fit(spark, dataset, request):
    bronze = jobs.bronze(spark, request.getfixturevalue(dataset))
    want = compared(bronze)
    got = {r["ano"]: tuple(r)[1:] for r in hiring_wage_gap(bronze).collect()}
    assert set(got) == set(want)
    for year, values in want.items():
        assert got[year] == pytest.approx(values, abs=1e-7)


def test_undetermined_gaps_are_null(spark):
    # made-up hires: sex, age, hours, occupation, year
    hires = [
        (1, 30, "44", 1, 202001), (3, 30, "44", 2, 202001),  # never in one group
        (1, 30, "44", 1, 202101), (3, 40, "44", 1, 202101),  # sex and age go together
        (1, 30, "44", 1, 202201), (3, 30, "44", 1, 202201),  # age and hours never vary
        (1, 30, "44", 1, 202301),
    ]
    rows = [(1, s, a, h, o, None, m, "2000,00" if s == 1 else "1000,00") for s, a, h, o, m in hires]
    schema = "saldomovimentacao long, sexo long, idade long, horascontratuais string, cbo2002ocupacao long, graudeinstrucao long, competenciamov long, salario string"
    got = {r["ano"]: (r["diferenca_bruta"], r["diferenca_ajustada"]) for r in hiring_wage_gap(spark.createDataFrame(rows, schema)).collect()}
    half = pytest.approx(math.log(0.5))
    assert got == {2020: (half, None), 2021: (half, None), 2022: (half, half), 2023: (None, None)}
