"""Sections by weight, and a fact that is read in part."""

from pyspark.sql import functions as F

from laborlake import jobs
from laborlake.plans import selective_fact
from laborlake.plans.section_bridge import section_bridge


def scanned_rows(df):
    """Rows that the scan of a query without a shuffle gave to the filter after it."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


def test_other_municipalities_are_skipped(spark, tmp_path):
    # made-up fact: 40 municipalities, equally frequent in every month
    fact = spark.range(120_000).select((F.col("id") % 40).alias("localizacao_id"), F.col("id").alias("ocupacao_id"), F.lit(1).alias("admissoes"), F.lit(0).alias("desligamentos"), (2020 + F.floor(F.col("id") / 60_000)).cast("string").alias("ano"), (F.floor(F.col("id") / 40) % 12 + 1).cast("string").alias("mes"))
    selective_fact.write_selective_fact(fact, str(tmp_path / "fact"))
    stored = selective_fact.stored_fact(spark, str(tmp_path / "fact"), fact)
    one = stored.where("localizacao_id = 17")
    assert one.count() == 3_000 and scanned_rows(one) <= 0.25 * 120_000
    assert scanned_rows(stored.where("localizacao_id = 99")) == 0


def test_only_partitions_of_the_quarter_are_read(spark, sf0001, tmp_path):
    profile = jobs.municipality_quarter_profile(spark, sf0001)
    plan = profile._jdf.queryExecution().toString()
    assert "dynamicpruning" in plan and "PushedFilters: [IsNotNull(localizacao_id), EqualTo(localizacao_id" in plan


def test_quarters_add_up_to_the_municipality(spark, sf0001):
    code = selective_fact.busiest_municipality(jobs.bronze(spark, sf0001))
    total = jobs.monthly_balance_by_municipality(spark, sf0001).where(f"municipio = {code} and data_movimentacao is not null").agg(F.sum("saldo")).first()[0]
    assert sum(jobs.municipality_quarter_profile(spark, sf0001, code, q).agg(F.sum("saldo")).first()[0] for q in (1, 2, 3, 4)) == total
    assert jobs.municipality_quarter_profile(spark, sf0001, -1).count() == 0


def test_sections_add_up_to_the_fact(spark, odd):
    assert section_bridge(jobs.bronze(spark, odd)).groupBy("ocupacao_id").agg(F.sum("peso").alias("w")).where("abs(w - 1) > 1e-9").count() == 0
    by_year = {r[0]: r[1] for r in jobs.star_section_bridge(spark, odd).groupBy("ano").agg(F.sum("admissoes")).collect()}
    want = {r[0]: r[1] for r in jobs.fact_counts(spark, odd).groupBy("ano").agg(F.sum("admissoes")).collect()}
    assert by_year.keys() == want.keys() and all(abs(by_year[y] - want[y]) < 1e-6 for y in want)
