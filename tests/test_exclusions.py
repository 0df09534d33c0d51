from collections import Counter

from laborlake.plans import exclusions

SCHEMA = "competenciamov long, saldomovimentacao long, idade long, salario string, partition_0 string, partition_1 string"


def movement(age, landed, month=202001, sign=1):
    return (month, sign, age, None, "mov", landed)


def withdraw(spark, tmp_path, movements, records):
    file = spark.createDataFrame(records, SCHEMA).drop("partition_0", "partition_1")
    report = exclusions.withdraw_excluded(spark, spark.createDataFrame(movements, SCHEMA), file, str(tmp_path))
    stays = spark.read.parquet(f"{tmp_path}/movimentacoes").select("competenciamov", "saldomovimentacao", "idade", "salario", "partition_0", "partition_1")
    return {r[0] and str(r[0]): tuple(r)[1:] for r in report.collect()}, Counter((*tuple(r)[:5], str(r[5])) for r in stays.collect())


def test_each_record_withdraws_one_equal_movement(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exclusions, "_COPIES_PER_ROW", 2)
    many = [movement(30, "b")] * 6 + [movement(30, "a")] * 2
    once, null = movement(40, "a", sign=-1), movement(None, "a", month=202013)
    untouched = [movement(50, "a")] * 3
    records = [movement(30, "")] * 3 + [movement(40, "", sign=-1)] * 2 + [null] + [movement(99, "", month=202005)]
    report, stays = withdraw(spark, tmp_path, [*many, once, null, null, *untouched], records)
    # those landed first go first
    assert stays == Counter([movement(30, "b")] * 5 + [null] + untouched)
    assert report == {"2020-01-01": (8, 0, 8, 4, 1), None: (1, 0, 1, 1, 0), "2020-05-01": (0, 0, 0, 0, 1)}
    alone = spark.read.parquet(f"{tmp_path}/exclusoes_sem_par").collect()
    assert {(r["idade"], r["registros"]) for r in alone} == {(40, 1), (99, 1)}


def test_without_records_nothing_changes(spark, tmp_path):
    rows = [movement(30, "a"), movement(30, "a")]
    report, stays = withdraw(spark, tmp_path, rows, [])
    assert stays == Counter(rows) and report == {"2020-01-01": (2, 0, 2, 0, 0)}


def test_many_records_do_not_shuffle_the_other_movements(spark, monkeypatch):
    monkeypatch.setattr(exclusions, "_MARKS", 1 << 16)
    movements = spark.range(20_000).selectExpr("id AS idade", "if(id % 3 = 0, null, 'x') AS salario", "'a' AS partition_0", "'b' AS partition_1")
    records = movements.where("idade % 10 = 0").select("idade", "salario")
    named, others = exclusions._split_by_hash(movements, records, records.columns)
    for part in (named, others):
        assert "Exchange hashpartitioning" not in part._jdf.queryExecution().executedPlan().toString()
    ages = {r["idade"] for r in named.collect()}
    assert ages >= set(range(0, 20_000, 10)) and len(ages) < 3_000
    assert ages | {r["idade"] for r in others.collect()} == set(range(20_000)) and others.count() == 20_000 - len(ages)
