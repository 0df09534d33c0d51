"""Interleave sources to target weights by proportionate-fair scheduling.

Each source is a queue of blocks. With integer weights that sum to W, block k of
a source of weight w is released at slot floor(k W / w) and due by slot
ceil((k + 1) W / w); serving the released block that is due first meets every
deadline, so after any number of slots each source is less than one block away
from its share. The schedule repeats every W slots, so one short pattern places
every block of any number of documents.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlake.llm.storage import stored
from laborlake.operators.joins import counted_broadcast

#: Who gets each slot of one pattern: the weight class (its place in ``classes``)
#: and the how-manieth block of that class. All members of a class have the same
#: release times and deadlines, so only classes are compared. Slots are gathered
#: in chunks, so that adding one doesn't copy the whole pattern.
_PATTERN = """
aggregate(
  sequence(0L, (total - 1) div 1024),
  named_struct('done', transform(classes, c -> 0L), 'chunks', cast(array() as array<array<struct<class: int, block: bigint>>>)),
  (pattern, chunk) -> transform(
    array(aggregate(
      sequence(chunk * 1024, least(total, (chunk + 1) * 1024) - 1),
      named_struct('done', pattern.done, 'slots', cast(array() as array<struct<class: int, block: bigint>>)),
      (state, slot) -> transform(
        array(array_min(filter(
          transform(classes, (c, i) -> named_struct(
            'due', ((state.done[i] div c.members + 1) * total + c.weight - 1) div c.weight, 'i', i,
            'released', (state.done[i] div c.members) * total div c.weight)),
          block -> block.released <= slot)).i),
        next -> named_struct(
          'done', transform(state.done, (n, i) -> if(i = next, n + 1, n)),
          'slots', concat(state.slots, array(named_struct('class', next, 'block', state.done[next])))))[0])),
    part -> named_struct('done', part.done, 'chunks', concat(pattern.chunks, array(part.slots))))[0],
  pattern -> flatten(pattern.chunks))
"""


def tempered_weight(rows: Column, power: float = 0.5, total: int = 100) -> Column:
    """Whole-number weights in proportion to ``rows ** power`` that sum to about
    ``total``: small sources count for more than their size."""
    share = F.pow(rows.cast("double"), F.lit(power))
    return F.greatest(F.round(share * total / F.sum(share).over(Window.partitionBy())).cast("bigint"), F.lit(1))


def _schedule(sizes: DataFrame, block_rows: int) -> DataFrame:
    """For each source (source, rows, weight), where its blocks go: phases with
    their first pattern, first slot, pattern length and the source's slots.

    A phase lasts until a source runs out; the others then share its slots.
    """
    blocks = F.ceil(F.col("rows") / block_rows)
    sources = sizes.select("source", "weight", F.ceil(blocks / F.col("weight")).cast("bigint").alias("patterns"))
    # those of a class that last longest sit first, so the active ones are always seats 0 to members - 1
    seats = sources.withColumn("seat", F.row_number().over(Window.partitionBy("weight").orderBy(F.desc("patterns"), "source")) - 1)
    ends = sources.select("patterns").distinct().withColumn("phase", F.row_number().over(Window.orderBy("patterns")))
    classes = sources.groupBy("weight", "patterns").agg(F.count(F.lit(1)).alias("sources")).join(ends, "patterns")
    lasting = Window.partitionBy("weight").orderBy(F.desc("phase"))
    since = F.coalesce(F.lead("phase").over(lasting), F.lit(0)) + 1
    active = classes.select("weight", F.sum("sources").over(lasting).alias("members"), F.sequence(since, F.col("phase")).alias("phases"))
    active = active.select("weight", "members", F.explode("phases").alias("phase"))
    phases = active.groupBy("phase").agg(
        F.sort_array(F.collect_list(F.struct("weight", "members"))).alias("classes"), F.sum(F.col("weight") * F.col("members")).alias("total")
    )
    # one row per source size at which a source runs out: a short table
    in_order = Window.orderBy("phase")
    phases = phases.join(ends, "phase").withColumn("begins", F.coalesce(F.lag("patterns").over(in_order), F.lit(0)))
    slots = (F.col("patterns") - F.col("begins")) * F.col("total")
    phases = phases.withColumn("first_slot", F.sum(slots).over(in_order) - slots)
    tasks = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    served = phases.repartition(tasks, "phase").select("begins", "first_slot", "total", "classes", F.posexplode(F.expr(_PATTERN)).alias("slot", "given"))
    own = served.selectExpr(
        "begins", "first_slot", "total", "cast(slot as bigint) as slot", "classes[given.class].weight as weight",
        "given.block % classes[given.class].members as seat", "given.block div classes[given.class].members as nth",
    )
    own = own.join(seats, ["weight", "seat"]).groupBy("source", "begins", "first_slot", "total")
    own = own.agg(F.sort_array(F.collect_list(F.struct("nth", "slot")))["slot"].alias("slots"))
    return own.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("begins", "first_slot", "total", "slots")), asc=False).alias("phases"))


def mix_sources(
    documents: DataFrame, weights: Mapping[str, int] | None = None, other_weight: int = 1, block_rows: int = 16, bucket_rows: int = 20_000
) -> DataFrame:
    """All rows of ``documents`` in mixed order, with the order in
    ``mix_position`` (increasing, with gaps; an existing column is replaced).

    ``documents`` needs ``doc_id``, ``text`` and ``source``; NULL is a source of
    its own. ``weights`` gives sources whole-number weights of 1 or more, and
    ``other_weight`` is that of all others; without ``weights`` they are
    tempered by size. Each source is shuffled by a hash of its rows, then cut
    into blocks of ``block_rows``. In any prefix a source is less than one block
    away from its weight, until the first source runs out; the others then go
    on by their own weights. Every row appears once.
    """
    if weights is not None and min([other_weight, *weights.values()]) < 1:
        raise ValueError("weights must be 1 or more")
    rows = documents.drop("mix_position")
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    # narrow buckets of the hash, so that no task ranks a whole source
    buckets = max(1, documents.count() // bucket_rows)
    drawn = rows.select(F.struct("*").alias("row"), source.alias("source"), F.xxhash64("doc_id", "text").alias("draw"))
    bucket = F.floor((F.col("draw") / F.lit(2.0**64) + 0.5) * buckets)
    drawn = drawn.withColumn("bucket", F.least(bucket, F.lit(buckets - 1)))

    counts = stored(drawn.groupBy("source", "bucket").agg(F.count(F.lit(1)).alias("rows")), "source_counts")
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("source", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    sizes = counts.groupBy("source").agg(F.sum("rows").alias("rows"))
    if weights is None:
        weight = tempered_weight(F.col("rows"))
    else:
        given = F.create_map(*[F.lit(x) for k, v in weights.items() for x in ("=" + k, v)]) if weights else F.create_map().cast("map<string,int>")
        weight = F.coalesce(F.try_element_at(given, F.col("source")), F.lit(other_weight)).cast("bigint")
    plan = counted_broadcast(stored(_schedule(sizes.withColumn("weight", weight), block_rows), "source_schedule"), 10_000)
    widths = sizes.withColumn("weight", weight).select("source", "weight")

    place = F.row_number().over(Window.partitionBy("source", "bucket").orderBy("draw", "row.doc_id")) - 1
    ranked = drawn.withColumn("place", place).join(counted_broadcast(offsets), ["source", "bucket"])
    ranked = ranked.join(plan, "source").join(counted_broadcast(widths, 10_000), "source").withColumn("rank", F.col("offset") + F.col("place"))
    position = f"""
      transform(array(rank div {block_rows}), block -> transform(
        array(filter(phases, p -> p.begins <= block div weight)[0]),
        p -> (p.first_slot + (block div weight - p.begins) * p.total + p.slots[cast(block % weight as int)]) * {block_rows} + rank % {block_rows})[0])[0]
    """
    return ranked.select("row.*", F.expr(position).alias("mix_position")).orderBy("mix_position")
