"""Movement counting: hires, separations and balance per group.

Every aggregate here is a sum or count, so Spark combines rows map-side
(partial aggregation) before the shuffle: a key holding a large share of the
rows - one municipality holds about a tenth - reaches its reducer as one
partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.functions.parsing import parse_year_month
from laborlake.functions.rules import hire_flag


def movement_rows(bronze: DataFrame, *keep: str | Column) -> DataFrame:
    """Bronze movements reduced to what counting needs: the movement month
    (``data_movimentacao``, NULL when invalid), the hire and separation flags
    and the requested extra columns."""
    hire = hire_flag("saldomovimentacao")
    return bronze.select(
        *keep,
        parse_year_month("competenciamov").alias("data_movimentacao"),
        hire.alias("admissoes"),
        (F.lit(1) - hire).cast("int").alias("desligamentos"),
    )


def flow_totals(df: DataFrame, keys: Sequence[str | Column], count_rows: bool = True, hires: str = "admissoes", separations: str = "desligamentos") -> DataFrame:
    """One row per distinct ``keys`` (NULL is a value): ``admissoes`` and
    ``desligamentos`` sums, ``saldo`` their difference and, optionally,
    ``movimentacoes`` = rows."""
    aggs = [
        F.sum(hires).cast("bigint").alias("admissoes"),
        F.sum(separations).cast("bigint").alias("desligamentos"),
    ]
    if count_rows:
        aggs.append(F.count(F.lit(1)).cast("bigint").alias("movimentacoes"))
    out = df.groupBy(*keys).agg(*aggs).withColumn("saldo", (F.col("admissoes") - F.col("desligamentos")).cast("bigint"))
    names = [k if isinstance(k, str) else None for k in keys]
    key_cols = [n for n in names if n is not None] or [c for c in out.columns if c not in {"admissoes", "desligamentos", "movimentacoes", "saldo"}]
    ordered = key_cols + ["admissoes", "desligamentos", "saldo"] + (["movimentacoes"] if count_rows else [])
    return out.select(*ordered)


def monthly_balance(fact: DataFrame, keys: Sequence[str] = (), date_col: str = "data_movimentacao") -> DataFrame:
    """``saldo = sum(admissoes - desligamentos)`` per ``keys`` and month.

    Months without rows are absent, not zero; the NULL month is a group of
    its own.  Sorted by month ascending with NULL last.
    """
    out = fact.groupBy(*keys, date_col).agg(
        F.sum(F.col("admissoes") - F.col("desligamentos")).cast("bigint").alias("saldo")
    )
    return out.orderBy(*keys, F.col(date_col).asc_nulls_last())
