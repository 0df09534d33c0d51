"""One movements table for all years, from both source layouts.

The old layout (to 2019) and the new one (from 2020) name, type and code their
columns differently. Here both are brought to the columns they share, so that
one query covers every year: month, state, municipality, occupation, industry,
age, contract hours, salary, and whether the movement is a hire.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.functions.parsing import month_text, parse_decimal_comma, parse_decimal_comma_int, parse_year_month, year_text
from laborlake.functions.rules import hire_flag
from laborlake.plans.star import write_partitioned

OLD, NEW = "antigo", "novo"
PARTITIONS = ["ano", "mes"]

#: Shared column -> its source column in the old and in the new layout.
SOURCES = {
    "data_movimentacao": ("competencia_declarada", "competenciamov"),
    "uf": ("uf", "uf"),
    "localizacao_id": ("municipio", "municipio"),
    "ocupacao_id": ("cbo_2002_ocupacao", "cbo2002ocupacao"),
    "subclasse": ("cnae_2_0_subclas", "subclasse"),
    "idade": ("idade", "idade"),
    "horascontratuais": ("qtd_hora_contrat", "horascontratuais"),
    "salario": ("salario_mensal", "salario"),
    "admissoes": ("saldo_mov", "saldomovimentacao"),
}
_RULES = {"data_movimentacao": parse_year_month, "horascontratuais": parse_decimal_comma_int, "salario": parse_decimal_comma, "admissoes": hire_flag}


def _shared(bronze: DataFrame, layout: str, columns: Mapping[str, str]) -> DataFrame:
    values = [_RULES.get(name, lambda c: F.col(c).cast("bigint"))(source).alias(name) for name, source in columns.items()]
    return bronze.select(F.lit(layout).alias("origem"), *values).select(
        "*", (1 - F.col("admissoes")).alias("desligamentos"), year_text("data_movimentacao").alias("ano"), month_text("data_movimentacao").alias("mes")
    )


def all_years_movements(old_bronze: DataFrame, new_bronze: DataFrame) -> DataFrame:
    """One row per movement of either layout, repeats included.

    ``origem`` names the layout. Months outside 1 to 12 and values that are no
    number become NULL; whatever is not a hire counts as a separation. Old files
    state the month in which a movement was declared, which is also its own.
    """
    old = _shared(old_bronze, OLD, {name: source for name, (source, _) in SOURCES.items()})
    return old.unionAll(_shared(new_bronze, NEW, {name: source for name, (_, source) in SOURCES.items()}))


def write_all_years(spark: SparkSession, old_bronze: DataFrame, new_bronze: DataFrame, path: str) -> DataFrame:
    """Write the table partitioned by year and month, in place of all that
    ``path`` held, and return it as stored: a query for some months reads only those."""
    rows = all_years_movements(old_bronze, new_bronze)
    write_partitioned(rows, path, PARTITIONS)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)
