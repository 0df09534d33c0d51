"""Industry sections of occupations, by weight.

The occupation dimension keeps one section per occupation, though most
occupations are hired in many. The bridge has a row for each section of an
occupation, weighted by the share of its movements there, so totals by section
through the star schema add up to those of the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborlake.operators.codebook import Codebook, lookup_labels


def section_bridge(bronze: DataFrame) -> DataFrame:
    """``ocupacao_id``, ``secao`` and ``peso``, the share of the occupation's
    movements that record the section. NULL is a value of both. The weights of an
    occupation sum to 1."""
    pairs = bronze.groupBy(F.col("cbo2002ocupacao").cast("bigint").alias("ocupacao_id"), "secao").agg(F.count(F.lit(1)).alias("n"))
    return pairs.select("ocupacao_id", "secao", (F.col("n") / F.sum("n").over(Window.partitionBy("ocupacao_id"))).alias("peso"))


def section_totals(fact: DataFrame, bridge: DataFrame, codebook: DataFrame | Codebook) -> DataFrame:
    """Weighted hires and separations per section and year of the fact.

    Movements are summed per occupation and year before they meet the bridge,
    so the join sees thousands of rows however many movements there are."""
    yearly = fact.groupBy("ocupacao_id", "ano").agg(F.sum("admissoes").alias("a"), F.sum("desligamentos").alias("d"))
    side = bridge.withColumnRenamed("ocupacao_id", "_id")
    weighted = yearly.join(side, F.col("ocupacao_id").eqNullSafe(F.col("_id")))
    totals = weighted.groupBy("secao", "ano").agg(F.sum(F.col("a") * F.col("peso")).alias("admissoes"), F.sum(F.col("d") * F.col("peso")).alias("desligamentos"))
    return lookup_labels(totals, codebook, {"rotulo": ("secao", F.col("secao"))}).select("secao", "ano", "rotulo", "admissoes", "desligamentos")
