"""A fact laid out for questions about one place and a part of the year.

Each month's rows are sorted by municipality and stored in short pages with
Bloom filters, so a reader skips the pages of other municipalities. A month
dimension knows the quarter of every (ano, mes) partition: joined to the fact, it
limits the partitions that are read at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.plans.star import FACT_PARTITIONS

PAGE_ROWS = 1_000


def write_selective_fact(fact: DataFrame, path: str) -> None:
    """Write the fact in place of what ``path`` held.

    Partition values are written as numbers, which makes the same folders. Spark would
    sort once more for text ones, and lose the order of municipalities."""
    numbers = fact.withColumns({name: F.col(name).cast("int") for name in FACT_PARTITIONS})
    (
        numbers.hint("rebalance", *FACT_PARTITIONS)
        .sortWithinPartitions(*FACT_PARTITIONS, "localizacao_id")
        .write.mode("overwrite")
        .partitionBy(*FACT_PARTITIONS)
        .option("parquet.page.row.count.limit", PAGE_ROWS)
        .option("parquet.bloom.filter.enabled#localizacao_id", "true")
        .parquet(path)
    )


def month_dimension(fact: DataFrame) -> DataFrame:
    """One row per month of the fact, keyed as its partitions are: ``ano``,
    ``mes``, ``semestre`` and ``trimestre``. Movements without a month have none."""
    quarter = F.ceil(F.col("mes").cast("int") / 3).cast("int")
    months = fact.select(*FACT_PARTITIONS).distinct().where("ano is not null and mes is not null")
    return months.select("ano", "mes", F.ceil(quarter / 2).cast("int").alias("semestre"), quarter.alias("trimestre"))


def busiest_municipality(bronze: DataFrame) -> int | None:
    """The municipality with the most movements, of equals the smallest code."""
    counts = bronze.where("municipio is not null").groupBy("municipio").count()
    first = counts.orderBy(F.desc("count"), "municipio").first()
    return first["municipio"] if first else None


def municipality_quarter(fact: DataFrame, months: DataFrame, occupations: DataFrame, municipality: int | None, quarter: int = 4) -> DataFrame:
    """Hires, separations and balance per year and occupation of one municipality
    in one quarter (1 to 4) of every year, with the occupation's label. NULL is an
    occupation of its own. ``months`` is a stored month dimension."""
    chosen = F.broadcast(months.where(F.col("trimestre") == quarter).select(*FACT_PARTITIONS))
    rows = fact.where(F.col("localizacao_id") == F.lit(municipality)).join(chosen, FACT_PARTITIONS)
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("admissoes", "desligamentos")]
    totals = rows.groupBy("ano", "ocupacao_id").agg(*sums).join(occupations.select("ocupacao_id", "ocupacao"), "ocupacao_id", "left")
    return totals.select("ano", "ocupacao_id", "ocupacao", "admissoes", "desligamentos", (F.col("admissoes") - F.col("desligamentos")).alias("saldo"))


def stored_fact(spark: SparkSession, path: str, fact: DataFrame) -> DataFrame:
    """The fact that was written to ``path``, with its partition columns as text."""
    return spark.read.schema(fact.schema).parquet(path)
