"""Bring a written star schema up to date with a revised codebook.

The star tables store labels, not codes, so a revised label has to be written
wherever its code occurs. Only partitions with such rows are rewritten.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.functions.parsing import parse_year_month
from laborlake.operators.codebook import Codebook, code_text
from laborlake.operators.joins import counted_broadcast
from laborlake.operators.survivors import dedup_by_key
from laborlake.plans import star
from laborlake.plans.redelivery import of_months
from laborlake.session import materialize

#: Label columns of each dimension, by the coded column behind them; the first is the key.
_DIMENSIONS = {
    "tabela_dim_localizacao": {"municipio": "municipio", "uf": "uf", "regiao": "regiao"},
    "tabela_dim_ocupacao": {"cbo2002ocupacao": "ocupacao", "secao": "secao", "subclasse": "subclasse"},
}


def changed_labels(before: DataFrame, after: DataFrame) -> DataFrame:
    """``(dominio, codigo, rotulo_antes, rotulo_depois)`` where two codebooks
    give a code different labels; a code that one of them lacks has a NULL label there."""
    old = before.withColumnRenamed("rotulo", "rotulo_antes")
    both = old.join(after.withColumnRenamed("rotulo", "rotulo_depois"), ["dominio", "codigo"], "full")
    return both.where(~F.col("rotulo_antes").eqNullSafe(F.col("rotulo_depois")))


def _uses(rows: DataFrame, columns: dict[str, str], changed: DataFrame, *keep: str) -> DataFrame:
    """How many ``rows`` carry each code whose label changed, by label column and ``keep``."""
    codes = F.array(*[F.struct(F.lit(c).alias("dominio"), F.lit(name).alias("coluna"), code_text(c).alias("codigo")) for c, name in columns.items()])
    counted = rows.select(*keep, F.inline(codes)).groupBy(*keep, "dominio", "coluna", "codigo").agg(F.count(F.lit(1)).alias("linhas"))
    return counted.join(changed, ["dominio", "codigo"])


def _rewrite_dimension(spark: SparkSession, fresh: DataFrame, path: str, parts: list[str]) -> None:
    """Write the partitions in which ``fresh`` and the stored table differ."""
    fresh, stored = materialize(fresh), star.read_star_table(spark, path, parts).select(fresh.columns)
    differing = fresh.exceptAll(stored).unionAll(stored.exceptAll(fresh)).select(*parts).distinct()
    differing = materialize(differing.select(F.struct(*parts).alias("part")))
    if differing.isEmpty():
        return
    here = F.struct(*parts).eqNullSafe(F.col("part"))
    # labels have changed places: a partition may be left without rows
    emptied = differing.join(fresh, here, "left_anti")
    files = star.read_star_table(spark, path, parts).select(*parts, F.col("_metadata.file_path").alias("file"))
    folders = files.join(emptied, here, "left_semi").select(F.regexp_replace("file", "/[^/]*$", "")).distinct().collect()
    star.write_partitioned(fresh.join(differing, here, "left_semi"), path, parts, only_written=True)
    for (folder,) in folders:
        fresh.drop(*parts).limit(0).write.mode("overwrite").parquet(unquote(folder))


def refresh_labels(spark: SparkSession, bronze: DataFrame, revised: DataFrame, codebook_path: str, out_root: str) -> DataFrame:
    """Bring the star tables under ``out_root`` from the codebook stored at
    ``codebook_path``, with which they were built, to the ``revised`` one.

    The revised codebook is stored last: a run that stops before that is
    repeated whole, and one without changed labels writes nothing. The report
    is stored as ``out_root/rotulos_alterados``.

    One row per table, label column and code in use whose label changed, with
    the label before and after and the table's rows with that code. For
    dimension attributes that is the code of the surviving row.
    """
    revised = Codebook(revised)
    changed = materialize(changed_labels(materialize(spark.read.parquet(codebook_path)), revised.df))
    changed = counted_broadcast(changed)

    used = materialize(_uses(bronze.withColumn("month", parse_year_month("competenciamov")), star.FACT_DECODED, changed, "month"))
    labels = ["rotulo_antes", "rotulo_depois"]
    reports = [used.groupBy(F.lit("tabela_fato").alias("tabela"), "coluna", "codigo", *labels).agg(F.sum("linhas").alias("linhas"))]
    for table, columns in _DIMENSIONS.items():
        key, *attributes = columns
        survivors = dedup_by_key(bronze.select(*columns), key, attributes)
        reports.append(_uses(survivors, columns, changed).select(F.lit(table).alias("tabela"), "coluna", "codigo", *labels, "linhas"))
    report = materialize(reports[0].unionAll(reports[1]).unionAll(reports[2]))

    tables = star.star_tables(bronze, revised)
    months = {r["month"] for r in used.select("month").distinct().collect()}
    if months:
        star.write_partitioned(star.build_fact(of_months(bronze, months), revised), f"{out_root}/tabela_fato", star.FACT_PARTITIONS, only_written=True)
    for table in {r["tabela"] for r in report.select("tabela").distinct().collect()} & set(_DIMENSIONS):
        _rewrite_dimension(spark, tables[table][0], f"{out_root}/{table}", tables[table][1])
    report.write.mode("overwrite").parquet(f"{out_root}/rotulos_alterados")
    revised.df.write.mode("overwrite").parquet(codebook_path)
    return report
