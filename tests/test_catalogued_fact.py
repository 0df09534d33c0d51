"""The fact asked by name while landing months are added to it."""

import uuid
from datetime import date

from pyspark.sql import functions as F

from laborlake import jobs
from laborlake.plans import lake, star
from laborlake.plans.catalogued_fact import add_landing_month, balance_revisions, publish_fact
from laborlake.session import materialize
from laborlake.sources.catalog import monthly_balance_sql, register_table, sql_query


def test_a_reading_by_name_follows_the_fact(spark, odd, tmp_path):
    movements, cb = jobs.bronze(spark, odd), jobs.codebook(spark, odd)
    last = movements.agg(F.max("partition_1")).first()[0]
    new = movements.where(F.col("partition_1") == last)
    name = publish_fact(spark, movements.where(F.col("partition_1") != last), cb, str(tmp_path / "fact"), "teste_fato", f"fato_{uuid.uuid4().hex}")
    balance = monthly_balance_sql(spark, name)
    before = {r[0]: r[1] for r in materialize(balance).collect()}
    partitions = sql_query(spark, f"SHOW PARTITIONS {name}").count()

    add_landing_month(spark, name, new, cb)
    after = {r[0]: r[1] for r in monthly_balance_sql(spark, name).collect()}
    assert after == {r[0]: r[1] for r in jobs.monthly_balance(spark, odd).collect()} != before
    assert sql_query(spark, f"SHOW PARTITIONS {name}").count() >= partitions
    assert sql_query(spark, f"SELECT count(*) FROM {name}").first()[0] == movements.count()
    spark.sql(f"DROP TABLE {name}")


def test_revisions_of_new_unchanged_and_undated_months(spark):
    schema = "data_movimentacao date, saldo bigint"
    before = spark.createDataFrame([(None, 3), (date(2020, 1, 1), -2)], schema)
    after = spark.createDataFrame([(None, 3), (date(2020, 1, 1), 1), (date(2020, 2, 1), 7)], schema)
    got = {str(r[0]): tuple(r)[1:] for r in balance_revisions(before, after).collect()}
    assert got == {"None": (3, 3, 0), "2020-01-01": (-2, 1, 3), "2020-02-01": (None, 7, 7)}


def test_forecast_from_landed_files_follows_a_changed_fact(spark, sf0001, tmp_path):
    # a made-up history file of 60 months, and one month of it added to the fact later
    months = [f"{y}-{m:02d}-01" for y in range(2015, 2020) for m in range(1, 13)]
    (tmp_path / "history.csv").write_text(",data_movimentacao,admissoes,desligamentos,saldo\n" + "".join(f"{i},{m},9,{i % 12},{9 - i % 12}\n" for i, m in enumerate(months)))
    history, root = str(tmp_path / "history.csv"), str(tmp_path / "lake")
    star.star_schema_build(spark, jobs.bronze(spark, sf0001), jobs.codebook(spark, sf0001), root)
    for table, partitions in lake.STAR_PARTITIONS.items():
        register_table(spark, "lake_test", table, f"{root}/{table}", partitions)
    before = {r["pos"]: tuple(r) for r in lake.forecast_registered_fact(spark, history, root, "lake_test").collect()}
    observed = [r for r in before.values() if r[2] is not None]
    assert sorted(before) == list(range(len(observed) + 35))
    assert {pos for pos, r in before.items() if r[3] is not None} == set(range(len(observed) - 3, len(observed) + 35))

    add_landing_month(spark, "lake_test.tabela_fato", jobs.bronze(spark, sf0001).where("competenciamov = 202105"), jobs.codebook(spark, sf0001))
    after = {r["pos"]: tuple(r) for r in lake.forecast_registered_fact(spark, history, root, "lake_test").collect()}
    changed = {pos for pos in before if before[pos][:3] != after[pos][:3]}
    assert [(str(after[pos][1]), after[pos][2]) for pos in changed] == [("2021-05-01", 2 * before[pos][2]) for pos in changed]
    assert len(changed) == 1 and spark.table("lake_test.coeficientes").count() == 1
