"""The fact as a catalogue table that grows month by month.

Analysts ask the fact by its name. Landing months are added to it in place, late
movements to the partitions of their earlier months, so the same question asked
again shows by how much each month was revised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.operators.codebook import Codebook
from laborlake.plans.star import FACT_PARTITIONS, build_fact, write_partitioned
from laborlake.sources.catalog import register_table


def publish_fact(spark: SparkSession, movements: DataFrame, codebook: DataFrame | Codebook, path: str, database: str, table: str) -> str:
    """Build the fact at ``path`` in place of what was there, and register it;
    returns its qualified name."""
    write_partitioned(build_fact(movements, codebook), path, FACT_PARTITIONS)
    return register_table(spark, database, table, path, FACT_PARTITIONS)


def add_landing_month(spark: SparkSession, table: str, movements: DataFrame, codebook: DataFrame | Codebook) -> None:
    """Append the fact rows of newly landed movements to a registered fact.

    Spark adds their partitions to the catalogue, and queries by name see them
    from then on, also in sessions that read the table before. Adding the same movements
    twice counts them twice; a corrected month goes through
    ``plans.redelivery`` instead.
    """
    fact = build_fact(movements, codebook).hint("rebalance", *FACT_PARTITIONS)
    fact.select(spark.table(table).columns).write.insertInto(table)


def balance_revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """How each month's balance changed between two readings of ``(data_movimentacao,
    saldo)``. The NULL month is a month of its own; one without movements in
    a reading has a NULL balance there and counts as 0."""
    old = before.select(F.col("data_movimentacao").alias("_month"), F.col("saldo").alias("saldo_antes"))
    new = after.select("data_movimentacao", F.col("saldo").alias("saldo_depois"))
    both = new.join(old, F.col("data_movimentacao").eqNullSafe(F.col("_month")), "full_outer")
    change = F.coalesce("saldo_depois", F.lit(0)) - F.coalesce("saldo_antes", F.lit(0))
    return both.select(F.coalesce("data_movimentacao", "_month").alias("data_movimentacao"), "saldo_antes", "saldo_depois", change.cast("bigint").alias("revisao"))
