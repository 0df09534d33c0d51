"""Star schema invariants on the odd tables (nulls, repeats, unknown codes)."""

import tempfile

import pytest
from pyspark.sql import functions as F

from laborlake import jobs
from laborlake.operators.codebook import Codebook, build_codebook
from laborlake.plans import star
from laborlake.sources import catalog


def test_star_invariants_and_rerun(spark, odd):
    bronze = jobs.bronze(spark, odd)
    cb = jobs.codebook(spark, odd)
    out = tempfile.mkdtemp()
    first = {r["tabela"]: (r["linhas"], r["particoes"]) for r in star.star_schema_build(spark, bronze, cb, out).collect()}
    second = {r["tabela"]: (r["linhas"], r["particoes"]) for r in star.star_schema_build(spark, bronze, cb, out).collect()}
    assert first == second
    assert first["tabela_fato"][0] == bronze.count()
    fact = star.read_star_table(spark, f"{out}/tabela_fato", star.FACT_PARTITIONS)
    assert fact.where(F.col("admissoes") + F.col("desligamentos") != 1).count() == 0
    dim = star.read_star_table(spark, f"{out}/tabela_dim_localizacao", star.LOCATION_PARTITIONS)
    assert dim.groupBy("localizacao_id").count().where("count > 1").count() == 0
    checks = {r["verificacao"]: r["ok"] for r in jobs.reports.star_reconciliation(bronze, fact, dim, star.read_star_table(spark, f"{out}/tabela_dim_ocupacao", star.OCCUPATION_PARTITIONS)).collect()}
    assert all(checks.values()) and len(checks) == 6


def test_missing_sheet_stops_the_build_before_writing(spark, sf0001):
    layout = jobs.table(spark, sf0001, "planilha_layout").where(F.col("aba") != "regiao")
    cb = Codebook(build_codebook(layout))
    out = tempfile.mkdtemp()
    with pytest.raises(ValueError):
        star.star_schema_build(spark, jobs.bronze(spark, sf0001), cb, out)
    import os

    assert os.listdir(out) == []


def test_registered_tables_read_partitions_as_text(spark, sf0001):
    out = tempfile.mkdtemp()
    star.star_schema_build(spark, jobs.bronze(spark, sf0001), jobs.codebook(spark, sf0001), out)
    parts = {"tabela_fato": star.FACT_PARTITIONS, "tabela_dim_localizacao": star.LOCATION_PARTITIONS, "tabela_dim_ocupacao": star.OCCUPATION_PARTITIONS}
    report = {r["tabela"]: r for r in catalog.register_tables(spark, out, "silver_teste", parts).collect()}
    assert report["tabela_fato"]["linhas"] == jobs.bronze(spark, sf0001).count()
    types = dict(spark.table("silver_teste.tabela_fato").dtypes)
    assert types["ano"] == "string" and types["mes"] == "string"
    months = {r["mes"] for r in spark.table("silver_teste.tabela_fato").select("mes").distinct().collect()}
    assert "3" in months and "03" not in months
    nulls = spark.table("silver_teste.tabela_fato").where("ano IS NULL").count()
    assert nulls == jobs.fact(spark, sf0001).where("ano IS NULL").count()
    assert spark.table("silver_teste.tabela_fato").where("ano = '__HIVE_DEFAULT_PARTITION__'").count() == 0


def test_fact_plan_has_no_python_and_prunes_columns(spark, sf0001):
    fact = jobs.fact(spark, sf0001)
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "movimentacoes" in line]
    assert scan and all("partition_1" not in line and "tamestabjan" not in line for line in scan)


def test_monthly_balance_as_sql_over_the_registered_fact(spark, sf0001):
    out = tempfile.mkdtemp()
    star.star_schema_build(spark, jobs.bronze(spark, sf0001), jobs.codebook(spark, sf0001), out)
    catalog.register_tables(spark, out, "silver_sql", {"tabela_fato": star.FACT_PARTITIONS})
    by_sql = [tuple(r) for r in catalog.monthly_balance_sql(spark, "silver_sql.tabela_fato").collect()]
    by_frames = [tuple(r) for r in jobs.monthly_balance(spark, sf0001).collect()]
    assert by_sql == by_frames
    assert by_sql[-1][0] is None


def test_star_from_paths_and_partition_pruning(spark, sf0001):
    import os

    from laborlake.plans.codebook_jobs import write_codebook_json

    root = tempfile.mkdtemp()
    write_codebook_json(jobs.codebook(spark, sf0001).df, os.path.join(root, "codebook"))
    report = star.star_schema_from_paths(spark, os.path.join(sf0001, "movimentacoes.parquet"), os.path.join(root, "codebook"), os.path.join(root, "star"))
    assert {r["tabela"] for r in report.collect()} == {"tabela_fato", "tabela_dim_localizacao", "tabela_dim_ocupacao"}
    fact = star.read_star_table(spark, os.path.join(root, "star", "tabela_fato"), star.FACT_PARTITIONS)
    one_month = fact.where((F.col("ano") == "2021") & (F.col("mes") == "3"))
    plan = one_month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ano" in plan
    assert one_month.count() == jobs.fact(spark, sf0001).where((F.col("ano") == "2021") & (F.col("mes") == "3")).count()
