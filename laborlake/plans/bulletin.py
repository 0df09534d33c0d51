"""The monthly employment bulletin: one table for the country, its states and
its municipalities, with the figures a press release quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborlake.operators.codebook import Codebook, lookup_labels

COUNTRY, STATE, CITY = "brasil", "uf", "municipio"


def employment_bulletin(movements: DataFrame, codebook: DataFrame | Codebook) -> DataFrame:
    """One row per territory and month with movements.

    ``movements`` is the table of all years; rows without a month are left out,
    and those without a state or municipality code count only where it is not
    needed. ``saldo_ano`` runs from January, ``saldo_12m`` over 12 calendar months, and
    ``variacao_ano`` compares with the same month a year before. Months without
    movements count as 0 there; where a month before the first one of the table
    would be needed, the figure is NULL.

    Movements are first summed per place and month. All else works on those sums,
    whose number the code lists bound.
    """
    month = (F.year("data_movimentacao") * 12 + F.month("data_movimentacao")).cast("int")
    flows = movements.where("data_movimentacao is not null").groupBy("uf", "localizacao_id", "data_movimentacao").agg(
        F.sum("admissoes").alias("admissoes"), F.sum("desligamentos").alias("desligamentos")
    )
    places = F.array(
        F.struct(F.lit(COUNTRY).alias("nivel"), F.lit(0).cast("bigint").alias("codigo")),
        F.struct(F.lit(STATE).alias("nivel"), F.col("uf").alias("codigo")),
        F.struct(F.lit(CITY).alias("nivel"), F.col("localizacao_id").alias("codigo")),
    )
    rows = flows.select(F.explode(places).alias("p"), "data_movimentacao", "admissoes", "desligamentos").where("p.codigo is not null")
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("admissoes", "desligamentos")]
    monthly = rows.groupBy("p.nivel", "p.codigo", "data_movimentacao").agg(*sums)
    monthly = monthly.withColumn("saldo", F.col("admissoes") - F.col("desligamentos")).withColumn("_month", month)

    territory = Window.partitionBy("nivel", "codigo").orderBy("_month")
    year = Window.partitionBy("nivel", "codigo", F.year("data_movimentacao")).orderBy("_month")
    # the whole country has a row for every month that any place has
    first = monthly.where(F.col("nivel") == COUNTRY).agg(F.min("_month")).first()[0]
    known = F.col("_month") - F.lit(first)
    figures = monthly.select(
        "*",
        F.sum("saldo").over(year).alias("saldo_ano"),
        F.when(known >= 11, F.sum("saldo").over(territory.rangeBetween(-11, 0))).alias("saldo_12m"),
        F.when(known >= 12, F.col("saldo") - F.coalesce(F.sum("saldo").over(territory.rangeBetween(-12, -12)), F.lit(0))).alias("variacao_ano"),
    )
    named = lookup_labels(figures, codebook, {"_uf": ("uf", F.col("codigo")), "_city": ("municipio", F.col("codigo"))})
    nome = F.when(F.col("nivel") == COUNTRY, "Brasil").when(F.col("nivel") == STATE, F.col("_uf")).otherwise(F.col("_city"))
    return named.select(
        "nivel", "codigo", "data_movimentacao", nome.alias("nome"), "admissoes", "desligamentos", "saldo", "saldo_ano", "saldo_12m", "variacao_ano"
    )
