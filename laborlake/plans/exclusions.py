"""Movements that employers had excluded later.

An exclusion record repeats the columns of the movement it withdraws, because
movements have no key. Each record withdraws one equal movement, so copies are
counted, not joined one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.functions.parsing import parse_year_month
from laborlake.functions.rules import hire_flag
from laborlake.plans.star import read_star_table, write_partitioned
from laborlake.session import materialize, work_dir

#: Where a movement landed; no part of what makes two movements equal.
LANDED = ["partition_0", "partition_1"]
_COPIES_PER_ROW = 100_000
#: Bits that mark hashes of records: two million words for any number of records.
_MARKS = 1 << 27


def _split_by_hash(movements: DataFrame, records: DataFrame, same: list[str]) -> tuple[DataFrame, DataFrame]:
    """Movements whose hash is marked by a record, and all others.

    The marks are small enough to broadcast, so no movement is shuffled for
    this. Every movement that equals a record is among the first; with n records
    so is up to one in ``_MARKS / n`` of those that equal none.
    """
    mark = F.pmod(F.xxhash64(*same), F.lit(_MARKS))
    word, bit = F.shiftright(mark, 6), (mark % 64).cast("int")
    bits = records.select(word.alias("word"), bit.alias("bit"))
    marks = materialize(bits.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("marks")))
    found = movements.join(F.broadcast(marks), word == F.col("word"), "left")
    marked = F.coalesce(F.getbit("marks", bit) == 1, F.lit(False))
    return found.where(marked).select(movements.columns), found.where(~marked).select(movements.columns)


def withdraw_excluded(spark: SparkSession, movements: DataFrame, exclusions: DataFrame, out_root: str) -> DataFrame:
    """Write the movements that stay to ``out_root/movimentacoes`` and the
    records that found no movement to ``out_root/exclusoes_sem_par`` (each once,
    with their number in ``registros``), and return the corrected balance.

    NULL equals NULL. Of equal movements those landed first go first. Only
    movements whose hash a record marks are grouped; all others are written as
    they are.

    One row per month of the movements or records: hires and separations that
    stay, their difference, movements withdrawn and records without a movement.
    """
    same = [c for c in movements.columns if c not in LANDED]
    named, others = _split_by_hash(movements, exclusions, same)

    landed = named.groupBy(*same, *LANDED).agg(F.count(F.lit(1)).alias("n"))
    records = exclusions.groupBy(*same).agg(F.count(F.lit(1)).alias("records"))
    landing = F.struct(*LANDED, "n")
    both = landed.select(*same, landing.alias("landing"), F.lit(0).cast("bigint").alias("records")).unionByName(records, allowMissingColumns=True)
    # collect_list passes over the NULL landings of records: one entry per landing month
    groups = both.groupBy(*same).agg(F.sort_array(F.collect_list("landing")).alias("landings"), F.sum("records").alias("records"))
    path = f"{work_dir(spark, 'exclusions')}/groups"
    groups.write.parquet(path)
    groups = spark.read.schema(groups.schema).parquet(path)

    until = "aggregate(slice(landings, 1, i + 1), 0L, (sum, l) -> sum + l.n)"
    stay = f"transform(landings, (l, i) -> named_struct('l', l, 'n', greatest(0L, least(l.n, {until} - records))))"
    left = groups.select(*same, F.expr(f"inline({stay})")).where("n > 0")
    # many copies are dealt to several tasks before they become rows
    left = left.select(*same, "l", "n", F.explode(F.sequence(F.lit(1), F.col("n"), F.lit(_COPIES_PER_ROW))).alias("first")).repartition(*same, "first")
    last = F.least(F.col("n"), F.col("first") + _COPIES_PER_ROW - 1)
    copies = left.select(*same, *[F.col(f"l.{c}") for c in LANDED], F.explode(F.sequence("first", last)).alias("copy")).drop("copy")
    write_partitioned(others.unionByName(copies), f"{out_root}/movimentacoes", ["partition_1"])

    total = F.aggregate("landings", F.lit(0).cast("bigint"), lambda n, entry: n + entry["n"])
    unmatched = groups.select(*same, (F.col("records") - total).alias("registros")).where("registros > 0")
    unmatched.write.mode("overwrite").parquet(f"{out_root}/exclusoes_sem_par")

    stays = read_star_table(spark, f"{out_root}/movimentacoes", ["partition_1"])
    unmatched = spark.read.schema(unmatched.schema).parquet(f"{out_root}/exclusoes_sem_par")
    hire, none = hire_flag("saldomovimentacao"), F.lit(0)

    def counts(rows: DataFrame, landed=none, hires=none, separations=none, alone=none) -> DataFrame:
        values = {"landed": landed, "admissoes": hires, "desligamentos": separations, "sem_par": alone}
        return rows.groupBy(parse_year_month("competenciamov").alias("data_movimentacao")).agg(*[F.sum(v).cast("bigint").alias(k) for k, v in values.items()])

    parts = counts(movements, landed=F.lit(1)).unionByName(counts(stays, hires=hire, separations=1 - hire)).unionByName(counts(unmatched, alone=F.col("registros")))
    months = parts.groupBy("data_movimentacao").agg(*[F.sum(c).alias(c) for c in parts.columns[1:]])
    return months.select(
        "data_movimentacao", "admissoes", "desligamentos",
        (F.col("admissoes") - F.col("desligamentos")).alias("saldo"),
        (F.col("landed") - F.col("admissoes") - F.col("desligamentos")).alias("excluidas"),
        "sem_par",
    )
