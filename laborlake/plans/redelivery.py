"""Landing months that are delivered again with corrections.

A landing month holds movements of many earlier months (late declarations), so
a new delivery changes several partitions of the fact. Only those are rebuilt;
the files of all others stay as they are.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.functions.parsing import parse_year_month
from laborlake.operators.codebook import Codebook
from laborlake.plans.star import FACT_PARTITIONS, build_fact, read_star_table, write_partitioned

LANDING = "partition_1"
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def _one_of(value: Column, values: Collection) -> Column:
    """Whether ``value`` is one of ``values``, None standing for NULL."""
    return F.coalesce(value.isin([v for v in values if v is not None]), F.lit(False)) | (value.isNull() & F.lit(None in values))


def of_months(movements: DataFrame, months: Collection[date | None]) -> DataFrame:
    """The movements of ``months``. Unless unreadable months are among them,
    the raw column is compared too, by which Parquet skips what it can."""
    found = movements.where(_one_of(parse_year_month("competenciamov"), months))
    return found if None in months else found.where(F.col("competenciamov").isin([m.year * 100 + m.month for m in months]))


def _months(movements: DataFrame) -> set[date | None]:
    return {r[0] for r in movements.select(parse_year_month("competenciamov")).distinct().collect()}


def refresh_landing_months(
    spark: SparkSession, delivery: DataFrame, codebook: DataFrame | Codebook, bronze_path: str, fact_path: str
) -> DataFrame:
    """Replace the landing months in ``delivery`` by its rows, in the bronze
    table (partitioned by ``partition_1``) and in the fact.

    The fact is rewritten first and bronze last: a run that stops in between
    leaves the old bronze, from which the same call finds the same partitions
    again. A repeated delivery changes no row, and one without rows nothing.

    Returns one row per (ano, mes) of the fact: its rows, hires and separations,
    and whether this run rewrote the partition.
    """
    landed = [r[0] for r in delivery.select(LANDING).distinct().collect()]
    touched: set[date | None] = set()
    if landed:
        bronze = read_star_table(spark, bronze_path, [LANDING])
        replaced = _one_of(F.col(LANDING), landed)
        corrected = bronze.where(~replaced).unionByName(delivery)
        delivered = _months(delivery)
        withdrawn = _months(bronze.where(replaced)) - delivered
        touched = delivered | withdrawn
        fact = build_fact(of_months(corrected, touched), codebook)
        write_partitioned(fact, fact_path, FACT_PARTITIONS, only_written=True)
        # a month left without rows is not among the partitions just written
        for gone in withdrawn - _months(of_months(corrected, withdrawn)):
            ano, mes = (gone.year, gone.month) if gone else (_NULL_FOLDER, _NULL_FOLDER)
            fact.drop(*FACT_PARTITIONS).limit(0).write.mode("overwrite").parquet(f"{fact_path}/ano={ano}/mes={mes}")
        write_partitioned(delivery, bronze_path, [LANDING], only_written=True)
    return (
        read_star_table(spark, fact_path, FACT_PARTITIONS)
        .groupBy(*FACT_PARTITIONS)
        .agg(
            F.count(F.lit(1)).alias("linhas"),
            F.sum("admissoes").alias("admissoes"),
            F.sum("desligamentos").alias("desligamentos"),
            F.max(_one_of(F.col("data_movimentacao"), touched)).alias("regravada"),
        )
    )
