"""Deterministic one-row-per-key survivors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_by_key(df: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """One row per distinct ``key`` (NULL forming its own row) carrying the
    smallest ``attrs`` tuple among that key's rows, compared field by field
    with NULL before any value.

    The tuple is taken whole from one row, never mixed across rows.  ``min``
    of a struct is combined map-side, so a key holding a large share of the
    rows costs one small partial row per task, not one hot reducer.
    """
    s = F.min(F.struct(*attrs)).alias("__s")
    return df.groupBy(key).agg(s).select(key, *[F.col(f"__s.{a}").alias(a) for a in attrs])
