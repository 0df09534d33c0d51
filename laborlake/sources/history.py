"""The pre-aggregated monthly history file of the old layout.

A comma-separated UTF-8 file with a header whose first name is empty (the
index column a spreadsheet export leaves), then ``data_movimentacao``,
``admissoes``, ``desligamentos`` and ``saldo``.  Spark names the unnamed
column ``_c0``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.functions.parsing import to_period


def scan_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """``(_c0, data_movimentacao, admissoes, desligamentos, saldo)`` with
    types inferred from the file, then pinned: the index and counts as
    bigint, the date text as a date."""
    raw = spark.read.option("header", "true").option("inferSchema", "true").csv(path)
    first = raw.columns[0]
    return raw.select(
        F.col(f"`{first}`").cast("bigint").alias("_c0"),
        to_period(F.col("data_movimentacao")).alias("data_movimentacao"),
        F.col("admissoes").cast("bigint"),
        F.col("desligamentos").cast("bigint"),
        F.col("saldo").cast("bigint"),
    )
