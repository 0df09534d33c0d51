import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from laborlake import jobs
from laborlake.operators.codebook import build_codebook
from laborlake.plans import star
from laborlake.plans.relabelling import refresh_labels

PARTITIONS = {"tabela_fato": star.FACT_PARTITIONS, "tabela_dim_localizacao": star.LOCATION_PARTITIONS, "tabela_dim_ocupacao": star.OCCUPATION_PARTITIONS}


def files(root):
    return {os.path.join(folder, f) for folder, _, names in os.walk(root) for f in names if f.endswith(".parquet") and "tabela_" in folder}


@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
def test_refreshed_star_equals_a_fresh_build(spark, tmp_path, dataset, request):
    data = request.getfixturevalue(dataset)
    bronze, revised = jobs.bronze(spark, data), build_codebook(jobs.table(spark, data, "planilha_layout"))
    # made-up earlier labels: a state under another name, one section named like another, an attribute used in one month without one
    uf = bronze.where("uf is not null").agg(F.min("uf").cast("string")).first()[0]
    rare = "2"
    bronze = bronze.withColumn("racacor", F.when(F.col("competenciamov") == 202103, 2).otherwise(1).cast("bigint"))
    code = F.col("codigo")
    label = (
        F.when((F.col("dominio") == "uf") & (code == uf), F.lit("Old: name/100%"))
        .when((F.col("dominio") == "secao") & (code == "A"), F.lit("B"))
        .when((F.col("dominio") == "racacor") & (code == rare), F.lit(None))
        .otherwise(F.col("rotulo"))
    )
    before = revised.withColumn("rotulo", label)
    root, stored = str(tmp_path / "star"), str(tmp_path / "codebook")
    before.write.parquet(stored)
    star.star_schema_build(spark, bronze, before, root)
    old_files = files(root)

    report = refresh_labels(spark, bronze, revised, stored, root).collect()
    assert {(r["tabela"], r["coluna"], r["codigo"]) for r in report} >= {("tabela_dim_localizacao", "uf", uf), ("tabela_fato", "racacor", rare)}
    assert {r["linhas"] for r in report if r["coluna"] == "racacor"} == {bronze.where(F.col("racacor") == rare).count()}
    for name, (fresh, parts) in star.star_tables(bronze, revised).items():
        got = star.read_star_table(spark, f"{root}/{name}", parts).select(fresh.columns)
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, fresh.collect())), name
    kept = old_files & files(root)
    assert any("tabela_dim_localizacao" in f for f in kept)
    assert {f.split("tabela_fato/")[1].rsplit("/", 1)[0] for f in old_files - kept if "tabela_fato" in f} == {"ano=2021/mes=3"}

    now = files(root)
    assert refresh_labels(spark, bronze, revised, stored, root).count() == 0
    assert files(root) == now
