"""Near-duplicate documents: MinHash signatures in an inverted join.

Each document is a set of word shingles with a signature of ``coordinates``
minima, and is posted under every (coordinate, value) pair. Two documents of
similarity 0.8 agree on about 0.8 of their coordinates; fewer than
``matches`` agree for about four such pairs in a million. So a document needs
posting only under the rarest of its values: whoever agrees with it on
``matches`` values meets it there too, and the long lists of common values are
skipped. Every link is confirmed on the full shingle sets.

Large groups of copies are never paired off within themselves. Documents with
equal sets are one node. In each list every node is first compared with the
list's most typical node alone, and the connected components of those links
are formed. Nodes that stay apart from their list's main component are then
searched for by their rarest shingles: two sets that reach the threshold must
share one of them, early enough in order of rarity to leave room for the rest.
Before sets are compared, so are their parities: 1,024 bits, of which each
shingle flips one, so two sets differ in as many shingles as bits at least.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.llm import flat_text
from laborlake.llm.components import connected_components
from laborlake.llm.storage import stored


def _shingle_slices(texts: pa.Array, size: int):
    """(hashes, first hash of each row) of lower-cased words, slice by slice."""
    for part in flat_text.text_slices(texts):
        data = flat_text.lower_ascii(part.data)
        words = flat_text.split_words(data, part.offsets)
        yield flat_text.shingles(flat_text.SpanHasher(data)(words.start, words.end), words.first, size)


def _set_id(distinct: np.ndarray) -> bytes:
    """128-bit digest of a set of hashes."""
    a = flat_text.mix(distinct + np.uint64(1)).sum(dtype=np.uint64)
    b = flat_text.mix(distinct ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64)
    return a.tobytes() + b.tobytes()


_PARITY_WORDS = 16


def _parities(distinct: np.ndarray) -> np.ndarray:
    """Whether an even or odd number of the set's hashes falls on each bit."""
    bits = _PARITY_WORDS * 64
    count = np.bincount((flat_text.mix(distinct) % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits(count.astype(np.uint8) & 1).view(np.int64)


def _signatures(size: int, coordinates: int):
    factors = np.random.default_rng(7).integers(1, 2**63, coordinates, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches):
        for batch in batches:
            ids, counts, keys = [], [], []
            for hashes, begin in _shingle_slices(batch["text"], size):
                full = np.flatnonzero(np.diff(begin))
                rows = np.zeros((len(begin) - 1, coordinates), np.uint64)
                if len(full):
                    for k, factor in enumerate(factors):
                        rows[full, k] = flat_text.mix(np.minimum.reduceat(hashes * factor, begin[full]) + np.uint64(k))
                keys.append(rows)
                for a, b in zip(begin[:-1], begin[1:]):
                    distinct = np.unique(hashes[a:b])
                    ids.append(_set_id(distinct))
                    counts.append(len(distinct))
            flat = np.concatenate(keys).reshape(-1).view(np.int64) if keys else np.zeros(0, np.int64)
            lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, coordinates, dtype=np.int32), flat)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids, pa.binary()), lists],
                ["doc_id", "n_shingles", "set_id", "keys"],
            )

    return sign


def _sets(size: int):
    def build(batches):
        for batch in batches:
            sets = [np.unique(h[a:b]) for h, begin in _shingle_slices(batch["text"], size) for a, b in zip(begin[:-1], begin[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([_set_id(x) for x in sets], pa.binary()),
                    pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64())),
                    pa.array([_parities(x) for x in sets], pa.list_(pa.int64())),
                ],
                ["set_id", "shingles", "parities"],
            )

    return build


def _reaches(common: Column | str, n_a: Column, n_b: Column, percent: int) -> Column:
    """common / (n_a + n_b - common) >= percent / 100, in whole numbers."""
    return F.expr(common) * (100 + percent) >= (n_a + n_b) * percent


def _pairs(rows: DataFrame, a: str, b: str) -> DataFrame:
    return rows.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    common = "size(array_intersect(set_a, set_b))"
    return pairs.where(_reaches(common, F.size("set_a"), F.size("set_b"), percent)).select("a", "b")


def _agreeing(pairs: DataFrame, nodes: DataFrame, matches: int) -> DataFrame:
    """The pairs that collide on ``matches`` coordinates at least."""
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("keys").alias(f"keys_{side}")), side)
    return pairs.where(F.size(F.array_intersect("keys_a", "keys_b")) >= matches).select("a", "b")


def _pairs_by_rare_shingles(apart: DataFrame, near: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of a node of ``apart`` and one of ``near`` (node, component) in
    another component that can reach the threshold.

    With the shingles of every set in one order, rarest first, the first
    common one at positions i and j leaves at most min(n - i, m - j) in common.
    Sets of n and m shingles that differ in d have (n + m - d) / 2 in common.
    """
    rows = near.join(sets, "node").select("node", "component", F.explode("shingles").alias("shingle"))
    holders = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"))
    ordered = (
        rows.join(holders, "shingle")
        .groupBy("node", "component")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("rarest"))
        .withColumn("n", F.size("rarest"))
    )
    reach = F.floor(F.col("n") * (100 - percent) / 100).cast("int") + 1
    early = ordered.select("node", "component", "n", F.posexplode(F.slice("rarest", 1, reach)).alias("at", "s")).where("s.holders > 1")
    early = early.select("node", "component", "n", "at", "s.shingle")
    smallest = early.groupBy("shingle").agg(F.min("n").alias("least_n"))
    early = early.join(smallest, "shingle").where(_reaches("n - at", F.col("n"), F.col("least_n"), percent))
    early = stored(early.join(sets.select("node", "parities"), "node"), "rare-shingles")
    x, y = early.join(apart.select("node").distinct(), "node", "left_semi").alias("x"), early.alias("y")
    room = _reaches("least(x.n - x.at, y.n - y.at)", F.col("x.n"), F.col("y.n"), percent)
    differ = " + ".join(f"bit_count(x.parities[{k}] ^ y.parities[{k}])" for k in range(_PARITY_WORDS))
    alike = _reaches(f"(x.n + y.n - ({differ})) / 2", F.col("x.n"), F.col("y.n"), percent)
    return _pairs(x.join(y, "shingle").where("x.component != y.component").where(room & alike), "x.node", "y.node")


def near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80, coordinates: int = 64, matches: int = 36
) -> DataFrame:
    """Group documents that are linked by near duplicates.

    ``documents`` needs ``doc_id`` and ``text``; other columns are not read.
    Two documents are linked if their sets of ``shingle_words``-word shingles
    have a Jaccard similarity of at least ``percent`` / 100. Words are runs of
    bytes other than white space, with A-Z in lower case. Fewer words are one
    shingle; a NULL or blank text has none and is linked with nothing.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (the set's size),
    ``component_id`` (the smallest doc_id that links lead to, itself
    included) and ``kept`` (whether that is the row's own). Rows that repeat a
    doc_id each get a row, and equal texts always share a component. A NULL
    doc_id yields NULL and false unless links lead to a row that has one.
    """
    signed = stored(
        documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
            _signatures(shingle_words, coordinates), "doc_id bigint, n_shingles bigint, set_id binary, keys array<bigint>"
        ),
        "signatures",
    )
    filled = signed.where("n_shingles > 0")
    groups = filled.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))

    distinct = filled.join(groups, "set_id").where("doc_id = first_id").dropDuplicates(["set_id"])
    posted = distinct.select("set_id", F.explode("keys").alias("key"))
    shared = posted.groupBy("key").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    lists = posted.join(shared, "key").groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct("length", "key"))).alias("lists"))
    rare = F.slice("lists", 1, F.size("lists") - matches + 1)
    nodes = stored(
        lists.where(F.size("lists") >= matches)
        .select("set_id", F.size("lists").alias("shared"), rare["key"].alias("posted"))
        .join(distinct.select("set_id", "doc_id", "keys"), "set_id")
        .withColumn("node", F.monotonically_increasing_id()),
        "candidates",
    )

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = stored(
        texts.join(nodes.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("text")
        .mapInArrow(_sets(shingle_words), "set_id binary, shingles array<bigint>, parities array<bigint>")
        .join(nodes.select("set_id", "node"), "set_id")
        .dropDuplicates(["node"])
        .select("node", "shingles", "parities"),
        "shingle-sets",
    )
    members = nodes.select("node", "shared", F.explode("posted").alias("key"))
    typical = members.groupBy("key").agg(F.min(F.struct(-F.col("shared"), "node")).alias("t")).select("key", F.col("t.node").alias("typical"))
    met = _pairs(members.join(typical, "key").where("node != typical"), "node", "typical")
    links = stored(_confirmed(_agreeing(met, nodes, matches), sets, percent), "links")

    found = connected_components(links)
    component = F.coalesce("component", "node").alias("component")
    placed = members.join(found, "node", "left").select("key", "node", component)
    main = typical.join(found, F.col("typical") == F.col("node"), "left").select("key", F.coalesce("component", "typical").alias("main"))
    apart = stored(placed.join(main, "key").where("component != main").select("key", "node"), "apart")
    near = placed.join(apart.select("key").distinct(), "key", "left_semi").select("node", "component").distinct()
    more = _confirmed(_pairs_by_rare_shingles(apart, near, sets, percent), sets, percent)
    found = connected_components(found.unionAll(more))

    first = nodes.join(found, "node").select("set_id", "component", F.col("doc_id").alias("first_id"))
    smallest = first.groupBy("component").agg(F.min("first_id").alias("linked_id"))
    linked = first.join(smallest, "component").select("set_id", "linked_id")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.coalesce("linked_id", "first_id"))
    return (
        signed.select("doc_id", "n_shingles", "set_id")
        .join(groups.join(linked, "set_id", "left"), "set_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
    )
