"""Intermediate tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from laborlake.session import work_dir

#: Whether Spark removes a query's shuffle files as soon as the query ends.
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table as Parquet to the session's shared folder
    and read it back: it is computed once, it cuts the lineage, and a lost
    executor costs a re-read of some files. The shuffle files behind it go at
    once; else they take disk until the driver collects its garbage."""
    path = f"{work_dir(df.sparkSession, name)}/table"
    conf = df.sparkSession.conf
    before = conf.get(_REMOVE_SHUFFLES, "false")
    conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_REMOVE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
