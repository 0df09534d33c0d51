"""Bounded samples of labelled rows to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, per_label: int, most_rows: int | None = None, distinct: bool = False) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, chosen by a hash of
    the row, and never more than twice as many. With so many labels that this
    exceeds ``most_rows``, all take part with equally fewer rows, one at least.
    If ``distinct``, rows that are equal count as one and are drawn once."""
    number = F.approx_count_distinct(F.xxhash64(*rows.columns)) if distinct else F.count(F.lit(1))
    counts = {r[0]: r[1] for r in rows.groupBy(label).agg(number).collect() if r[0] is not None}
    if not counts:
        return rows.limit(0)
    if most_rows is not None:
        per_label = max(min(per_label, most_rows // len(counts)), 1)
    # few rows are expected of a small share: without a margin a label could get none
    shares = {value: min(1.0, max(per_label, 20) / count) for value, count in counts.items()}
    limit = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col(label)]
    draw = F.pmod(F.xxhash64(*rows.columns), F.lit(1_000_000))
    place = F.row_number().over(Window.partitionBy(label).orderBy("draw"))
    drawn = rows.withColumn("draw", draw).where(F.col("draw") < limit * 1_000_000)
    if distinct:
        drawn = drawn.dropDuplicates()
    return drawn.withColumn("place", place).where(F.col("place") <= 2 * per_label).select(rows.columns)
