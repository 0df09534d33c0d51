"""Incremental conversion of old-layout text files to bronze.

The landing folder is read as a file stream (declared schema, the same
options and mapping as the batch conversion) and written by the Parquet file
sink, partitioned by ``partition_0``.  The checkpoint records which files
were converted and the sink's log records which output files are committed,
so a rerun converts only new files, a restart after a stop resumes without
losing or repeating a file, and readers of the bronze folder see committed
rows only.  Each run processes what is present and stops
(``availableNow``), which suits scheduled ingestion.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from laborlake.sources.old_layout import apply_mapping, csv_options, landing_dirs, raw_schema


# Copied files may keep old timestamps; without this a file much older than the
# newest one seen would be skipped for good.
ANY_FILE_AGE = "36500d"


def ingest_incremental(
    spark: SparkSession,
    src: str,
    dst: str,
    checkpoint: str,
    depth_glob: str = "*/*/*",
    sep: str = ";",
    encoding: str = "ISO-8859-1",
    files_per_batch: int | None = None,
) -> None:
    """Convert the files under ``src`` (``year/month/file`` by default) not
    converted before, appending their rows under ``dst``."""
    reader = spark.readStream.schema(raw_schema()).options(**csv_options(sep, encoding)).option("maxFileAge", ANY_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.csv(f"{src.rstrip('/')}/{depth_glob}")
    rows = apply_mapping(raw.select("*", *landing_dirs(None)))
    query = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("compression", "snappy")
        .partitionBy("partition_0")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(dst)
    )
    query.awaitTermination()
