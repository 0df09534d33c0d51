"""Structured Streaming versions of the fact build and the monthly balance.

New-layout movement files arrive in a watched folder (one Parquet file per
declared month).  Both jobs read them as a file stream with a declared
schema and keep their progress in a checkpoint folder, so a stop and a
restart neither lose nor repeat a file.

* :func:`stream_fact_build` applies the fact rules (stateless, with the
  static codebook) and appends to a table partitioned by ``ano``/``mes``;
  a late row lands in the partition of its own movement month.
* :func:`stream_monthly_balance` keeps per-month totals in streaming state
  (bounded by the number of months) and after every micro-batch writes the
  months it updated as one partition; a late declaration revises its own
  month however late it comes, nothing is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laborlake.operators.aggregate import movement_rows
from laborlake.operators.codebook import Codebook, as_codebook
from laborlake.plans.star import FACT_PARTITIONS, build_fact, write_partitioned
from laborlake.streaming.ingest import ANY_FILE_AGE

_UPDATES = "data_movimentacao date, saldo bigint, movimentacoes bigint, lote bigint"


def movement_stream(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def stream_fact_build(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    codebook: DataFrame | Codebook,
    out_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Process every file present now (and not seen before) into the fact
    table, then stop; run it again to pick up files that arrived since."""
    cb = as_codebook(codebook)
    facts = build_fact(movement_stream(spark, source_dir, schema, files_per_batch), cb)
    query = (
        facts.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(*FACT_PARTITIONS)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(out_path)
    )
    query.awaitTermination()


def stream_monthly_balance(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    out_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep national monthly balances current as files arrive; returns them.

    Each micro-batch writes the new totals of the months it changed to its own
    partition ``lote`` of ``out_path``. One that is repeated after a stop
    replaces that partition.
    """
    rows = movement_rows(movement_stream(spark, source_dir, schema, files_per_batch))
    totals = rows.groupBy("data_movimentacao").agg(
        F.sum(F.col("admissoes") - F.col("desligamentos")).cast("bigint").alias("saldo"),
        F.count(F.lit(1)).cast("bigint").alias("movimentacoes"),
    )

    def write(updated: DataFrame, batch_id: int) -> None:
        write_partitioned(updated.withColumn("lote", F.lit(batch_id).cast("bigint")), out_path, ["lote"], only_written=True)

    query = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return streamed_balance(spark, out_path)


def streamed_balance(spark: SparkSession, path: str) -> DataFrame:
    """The latest totals that ``stream_monthly_balance`` wrote of each month."""
    updates = spark.read.schema(_UPDATES).parquet(path)
    latest = updates.groupBy("data_movimentacao").agg(F.max_by(F.struct("saldo", "movimentacoes"), "lote").alias("t"))
    return latest.select("data_movimentacao", "t.saldo", "t.movimentacoes")
