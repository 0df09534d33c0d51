"""A landing month delivered again: the fact equals a full rebuild, and other partitions keep their files."""

import os
from collections import Counter
from datetime import date

from pyspark.sql import functions as F

from laborlake import jobs
from laborlake.functions.parsing import parse_year_month
from laborlake.plans import redelivery, star
from laborlake.plans.redelivery import LANDING, refresh_landing_months


def files(path):
    found = [os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")]
    return {(f, os.stat(f).st_mtime_ns) for f in found}


def fact_rows(df):
    return Counter(tuple(r) for r in df.select(*star.FACT_COLUMNS).collect())


def store(spark, movements, codebook, root):
    star.write_partitioned(movements, f"{root}/bronze", [LANDING])
    star.write_partitioned(star.build_fact(movements, codebook), f"{root}/fact", star.FACT_PARTITIONS)
    return f"{root}/bronze", f"{root}/fact"


def test_corrected_month_replaces_the_faulty_one(spark, odd, tmp_path):
    movements, cb = jobs.bronze(spark, odd), jobs.codebook(spark, odd)
    last = movements.agg(F.max(LANDING)).first()[0]
    delivery = movements.where(F.col(LANDING) == last)
    paths = store(spark, movements.unionAll(delivery), cb, tmp_path)
    before = files(paths[1])
    report = refresh_landing_months(spark, delivery, cb, *paths).collect()
    want = fact_rows(star.build_fact(movements, cb))
    assert fact_rows(star.read_star_table(spark, paths[1], star.FACT_PARTITIONS)) == want

    kept = {(r["ano"], r["mes"]) for r in report if not r["regravada"]}
    unchanged = {f for f in before if any(f"/ano={a}/mes={m}/" in f[0] for a, m in kept)}
    assert kept and unchanged and unchanged <= files(paths[1])
    assert sum(r["linhas"] for r in report) == movements.count()

    refresh_landing_months(spark, delivery, cb, *paths)
    assert fact_rows(star.read_star_table(spark, paths[1], star.FACT_PARTITIONS)) == want
    assert star.read_star_table(spark, paths[0], [LANDING]).count() == movements.count()


def test_month_that_the_correction_withdraws_is_emptied(spark, sf0001, tmp_path):
    movements, cb = jobs.bronze(spark, sf0001), jobs.codebook(spark, sf0001)
    last = movements.agg(F.max(LANDING)).first()[0]
    month = parse_year_month("competenciamov")
    # made up for the test: the first delivery dates some movements in a year that has no others
    wrong = F.when((F.col(LANDING) == last) & (F.col("idade") % 2 == 0), F.lit(199901)).otherwise(F.col("competenciamov"))
    faulty = movements.withColumn("competenciamov", wrong.cast(movements.schema["competenciamov"].dataType))
    assert faulty.where(F.year(month) == 1999).count() > 0
    paths = store(spark, faulty, cb, tmp_path)
    report = refresh_landing_months(spark, movements.where(F.col(LANDING) == last), cb, *paths).collect()
    assert "1999" not in {r["ano"] for r in report}
    assert fact_rows(star.read_star_table(spark, paths[1], star.FACT_PARTITIONS)) == fact_rows(star.build_fact(movements, cb))


def test_withdrawn_rows_without_a_month(spark, sf0001, tmp_path):
    movements, cb = jobs.bronze(spark, sf0001).limit(200), jobs.codebook(spark, sf0001)
    # made up for the test: one landing month whose first delivery has only unreadable months
    landed = star.read_star_table(spark, store(spark, movements, cb, tmp_path / "rows")[0], [LANDING]).withColumn(LANDING, F.lit("1"))
    unreadable = landed.withColumn("competenciamov", F.lit(None).cast(landed.schema["competenciamov"].dataType))
    paths = store(spark, unreadable, cb, tmp_path)
    report = refresh_landing_months(spark, landed.where(parse_year_month("competenciamov").isNotNull()), cb, *paths).collect()
    assert report and all(r["ano"] and r["regravada"] for r in report)


def test_movements_without_a_landing_month_stay(spark, sf0001, tmp_path):
    movements, cb = jobs.bronze(spark, sf0001).limit(2000), jobs.codebook(spark, sf0001)
    # made up for the test: every tenth row has lost its landing month
    movements = movements.withColumn(LANDING, F.when(F.crc32(F.to_json(F.struct("*"))) % 10 > 0, F.col(LANDING))).checkpoint()
    last = movements.agg(F.max(LANDING)).first()[0]
    paths = store(spark, movements, cb, tmp_path)
    for delivery in (movements.where(F.col(LANDING) == last), movements.where(F.col(LANDING).isNull())):
        report = refresh_landing_months(spark, delivery, cb, *paths).collect()
        assert sum(r["linhas"] for r in report) == movements.count() and any(r["regravada"] for r in report)
    assert star.read_star_table(spark, paths[0], [LANDING]).count() == movements.count()


def test_only_the_months_of_a_delivery_are_scanned(spark, sf0001):
    found = redelivery.of_months(jobs.bronze(spark, sf0001), [date(2021, 3, 1), date(2022, 12, 1)])
    assert "In(competenciamov, [202103,202212])" in found._jdf.queryExecution().toString()


def test_delivery_without_rows_changes_nothing(spark, sf0001, tmp_path):
    movements, cb = jobs.bronze(spark, sf0001), jobs.codebook(spark, sf0001)
    paths = store(spark, movements, cb, tmp_path)
    before = files(tmp_path)
    report = refresh_landing_months(spark, movements.limit(0), cb, *paths).collect()
    assert files(tmp_path) == before and not any(r["regravada"] for r in report)
