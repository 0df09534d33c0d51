"""Tables kept up to date from declared-month batches of movements.

Each batch is one declared month (``partition_1``) of new-layout movements. It
is reduced to partial results, such as the hires per state and month among its
rows, which make up one partition of a plain Parquet table. Reading the table
combines the partitions. So a new batch writes only its own partition, one that
is delivered again replaces itself, and none has to come in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.operators.aggregate import flow_totals, movement_rows
from laborlake.operators.codebook import Codebook, as_codebook, lookup_labels
from laborlake.operators.survivors import dedup_by_key
from laborlake.plans.star import write_partitioned

BATCH = "partition_1"
_INCREMENTS = f"uf bigint, data_movimentacao date, admissoes bigint, desligamentos bigint, saldo bigint, {BATCH} string"
_CANDIDATES = f"localizacao_id bigint, uf_codigo bigint, regiao_codigo bigint, {BATCH} string"


def merge_batches(partial: DataFrame, path: str) -> None:
    """Put partial results of one batch or more into the table at ``path``, in place
    of what it had of the same batches."""
    write_partitioned(partial, path, [BATCH], only_written=True)


def state_increments(bronze: DataFrame) -> DataFrame:
    """Hires and separations per batch, state and month, for ``merge_batches``;
    rows with a NULL state or month are left out."""
    rows = movement_rows(bronze, "uf", BATCH).where(F.col("data_movimentacao").isNotNull() & F.col("uf").isNotNull())
    return flow_totals(rows, [BATCH, "uf", "data_movimentacao"], count_rows=False)


def state_balance(spark: SparkSession, path: str) -> DataFrame:
    """The state-by-month balance over all merged batches, with the last batch
    that had a movement of the state and month."""
    totals = [F.sum(c).cast("bigint").alias(c) for c in ("admissoes", "desligamentos", "saldo")]
    merged = spark.read.schema(_INCREMENTS).parquet(path)
    return merged.groupBy("uf", "data_movimentacao").agg(*totals, F.max(BATCH).alias("ultima_declaracao"))


def location_candidates(bronze: DataFrame) -> DataFrame:
    """The smallest (uf, regiao) pair per batch and municipality, for ``merge_batches``."""
    best = bronze.groupBy(BATCH, "municipio").agg(F.min(F.struct("uf", "regiao")).alias("s"))
    return best.select(BATCH, F.col("municipio").cast("bigint").alias("localizacao_id"), F.col("s.uf").alias("uf_codigo"), F.col("s.regiao").alias("regiao_codigo"))


def location_dimension(spark: SparkSession, path: str, codebook: DataFrame | Codebook) -> DataFrame:
    """The location dimension over all merged batches: the labels of the
    smallest (uf, regiao) pair that any batch has of a municipality."""
    best = dedup_by_key(spark.read.schema(_CANDIDATES).parquet(path).drop(BATCH), "localizacao_id", ["uf_codigo", "regiao_codigo"])
    lookups = {
        "municipio": ("municipio", F.col("localizacao_id")),
        "uf": ("uf", F.col("uf_codigo")),
        "regiao": ("regiao", F.col("regiao_codigo")),
    }
    return lookup_labels(best, as_codebook(codebook), lookups).select("localizacao_id", *lookups)
