"""Reports without a single exact answer, checked against brute force."""

import math

from pyspark.sql import functions as F

from laborlake import jobs
from laborlake.functions import parse_decimal_comma, parse_year_month


def test_salary_quantiles_within_rank_error(spark, sf0001):
    got = {(r["uf"], r["ano"]): r for r in jobs.salary_quantiles_by_state(spark, sf0001).collect()}
    b = jobs.bronze(spark, sf0001)
    rows = b.where(F.col("saldomovimentacao") == 1).select(
        "uf", F.year(parse_year_month("competenciamov")).alias("ano"), parse_decimal_comma("salario").alias("s")
    ).where("uf IS NOT NULL AND ano IS NOT NULL AND s IS NOT NULL").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r["uf"], r["ano"]), []).append(r["s"])
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key]["contratacoes"] == n
        for q, col in ((0.5, "mediana_aprox"), (0.9, "p90_aprox")):
            target = math.ceil(q * n)
            v = got[key][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_distinct_occupations_exact(spark, odd):
    got = {(r["uf"], r["ano"]): (r["contratacoes"], r["ocupacoes_aprox"]) for r in jobs.distinct_occupations_by_state(spark, odd).collect()}
    b = jobs.bronze(spark, odd).where(F.col("saldomovimentacao") == 1).select(
        "uf", F.year(parse_year_month("competenciamov")).alias("ano"), "cbo2002ocupacao"
    ).where("uf IS NOT NULL AND ano IS NOT NULL AND cbo2002ocupacao IS NOT NULL").collect()
    want = {}
    for r in b:
        n, s = want.get((r["uf"], r["ano"]), (0, set()))
        s.add(r["cbo2002ocupacao"])
        want[(r["uf"], r["ano"])] = (n + 1, s)
    assert got == {k: (n, len(s)) for k, (n, s) in want.items()}


def test_repeated_rows_tell_null_positions_apart(spark):
    from laborlake.plans.reports import repeated_movement_rows

    rows = [
        ("202001", None, 5), ("202001", 5, None), ("202001", 5, None),
        ("202001", 1, 1), ("202001", 1, 1), ("202001", 1, 1),
        ("202002", None, None), ("202002", None, None), ("202002", 2, 2),
    ]
    df = spark.createDataFrame(rows, "partition_1 string, a bigint, b bigint")
    got = {r["partition_1"]: (r["linhas"], r["grupos"], r["excedentes"]) for r in repeated_movement_rows(df).collect()}
    assert got == {"202001": (6, 2, 3), "202002": (3, 1, 1)}
