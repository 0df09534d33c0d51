"""Merkle manifest of a dataset, and versions of it that share its nodes.

The rows of each source are the leaves of a tree, in order of their ids, whose
nodes hash runs of 16; the roots of the sources are the leaves of one more tree.
Leaves are grouped into aligned blocks of 4,096, three levels high. A block's
nodes are built in one task, and the blocks' top nodes are the leaves of the next layer,
until one is left.

A changed leaf makes a new version of the whole tree. The tree is persistent: a
version shares every node with the others but the leaf's ancestors, which it
copies. Those within the leaf's block are copied from the block's nodes. For
those above, each block knows the nodes beside its way to the root, so that any
number of versions go on to their roots without another shuffle.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlake.llm.storage import stored
from laborlake.operators.joins import counted_broadcast

RUN = 16
BLOCK = RUN**3
_HEX = 64
_WAY = "array<struct<left: string, right: string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row, in hexadecimal: each value with its length in UTF-8
    bytes before it, or ``-`` for NULL, so that no two rows read the same."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place ``pos`` in their ``tree``, in the given order,
    and the tree's ``total``. No task holds more of a tree than a range of it."""
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = stored(ranged.withColumn("at", F.monotonically_increasing_id()), "manifest-leaves")
    ranged = ranged.withColumn("part", F.shiftright("at", 33))
    parts = ranged.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    return ranged.join(counted_broadcast(parts), ["tree", "part"]).withColumn("pos", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _levels(digests: list[str], whole: bool) -> list[str]:
    """Every level of a block from its leaves to its top node, each as one text.
    A block that is a ``whole`` tree is only as high as it needs to be."""
    levels = ["".join(digests)]
    while len(levels[-1]) > _HEX if whole else len(levels) < 4:
        below = levels[-1].encode()
        levels.append("".join(sha256(below[i : i + RUN * _HEX]).hexdigest() for i in range(0, len(below), RUN * _HEX)))
    return levels


def _build(batches):
    for batch in batches:
        levels = [_levels(digests.as_py(), total.as_py() <= BLOCK) for digests, total in zip(batch["digests"], batch["total"])]
        columns = {name: batch[name] for name in batch.schema.names if name != "digests"}
        yield pa.RecordBatch.from_pydict(columns | {"levels": pa.array(levels, pa.list_(pa.string()))})


def _blocks(nodes: DataFrame, extra: list[str]) -> DataFrame:
    """One row per aligned block of ``nodes`` (tree, total, pos, digest), with
    the digests of every level and the leaves' ``extra`` columns."""
    leaf = F.sort_array(F.collect_list(F.struct("pos", "digest", *extra)))
    blocks = nodes.groupBy("tree", "total", F.expr(f"pos div {BLOCK}").alias("block")).agg(leaf.alias("leaves"))
    blocks = blocks.select("tree", "total", "block", F.col("leaves.digest").alias("digests"), *[F.col(f"leaves.{c}").alias(c) for c in extra])
    kinds = [f"{c} array<{kind}>" for c, kind in nodes.select(*extra).dtypes] if extra else []
    schema = ", ".join(["tree string, total bigint, block bigint", *kinds, "levels array<string>"])
    return stored(blocks.mapInArrow(_build, schema), "manifest-blocks")


def _tops(blocks: DataFrame) -> DataFrame:
    """The blocks' top nodes as the nodes of the next layer."""
    total = F.ceil(F.col("total") / BLOCK).cast("bigint").alias("total")
    return blocks.select("tree", total, F.col("block").alias("pos"), F.element_at("levels", -1).alias("digest"))


def _beside(levels: list[str], place: int) -> list[tuple[str, str]]:
    """What stands left and right of a leaf and of its ancestors in their runs."""
    found = []
    for level in levels[:-1]:
        run, at = level[place // RUN * RUN * _HEX :][: RUN * _HEX], place % RUN * _HEX
        found.append((run[:at], run[at + _HEX :]))
        place //= RUN
    return found


def _rows(batches):
    """One block at a time."""
    return (batch.slice(k, 1).to_pylist()[0] for batch in batches for k in range(len(batch)))


def _ways(batches):
    """The way to the root of every leaf of each block."""
    for row in _rows(batches):
        above = [(x["left"], x["right"]) for x in row["way"]]
        count = len(row["levels"][0]) // _HEX
        ways = [[{"left": a, "right": b} for a, b in _beside(row["levels"], k) + above] for k in range(count)]
        yield pa.RecordBatch.from_pydict(
            {
                "tree": pa.array([row["tree"]] * count, pa.string()),
                "block": pa.array(range(row["block"] * BLOCK, row["block"] * BLOCK + count), pa.int64()),
                "way": pa.array(ways, pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))),
            }
        )


def _copy_path(digest: str, way: list[tuple[str, str]]) -> list[str]:
    """The copied ancestors of a leaf, from its parent to the root."""
    copied = []
    for left, right in way:
        digest = sha256((left + digest + right).encode()).hexdigest()
        copied.append(digest)
    return copied


def _versions(batches):
    for row in _rows(batches):
        above, levels = [(x["left"], x["right"]) for x in row["way"]], row["levels"]
        columns = {name: [] for name in ("leaf", "proof_sha256", "copied", "version_root")}
        for place, changed in enumerate(row["changed"]):
            leaf, way = levels[0][place * _HEX : (place + 1) * _HEX], _beside(levels, place) + above
            copied = _copy_path(changed or leaf, way)
            columns["leaf"].append(leaf)
            columns["proof_sha256"].append(sha256("".join(a + b for a, b in way).encode()).hexdigest())
            columns["copied"].append(copied if changed else None)
            columns["version_root"].append(copied[-1] if copied else changed or leaf)
        texts = {name: pa.array(c, pa.list_(pa.string()) if name == "copied" else pa.string()) for name, c in columns.items()}
        trees = pa.array([row["tree"]] * len(row["changed"]), pa.string())
        yield pa.RecordBatch.from_pydict({"doc_id": pa.array(row["doc_id"], pa.int64()), "tree": trees, **texts})


def manifest_versions(leaves: DataFrame) -> DataFrame:
    """The manifest of a dataset, and a version of it for every changed row.

    ``leaves`` has one row per row of the dataset: ``source``, ``doc_id``
    (bigint), ``digest`` (see ``row_digest``) and ``changed``, the digest of the row as
    changed, or NULL if it is as it was. NULL is a source of its own and the first;
    rows without an id come first in their source. Repeated ids are ordered by
    digest. Other columns are not read.

    Returns for each row: ``doc_id``, ``source``, ``leaf``, ``subroot`` (the
    source's root), ``root``, ``proof_sha256`` (hash of all nodes beside the way
    from leaf to root), ``copied`` (the nodes that the row's version does not share,
    from the leaf's parent to the version's root; NULL for unchanged rows) and
    ``version_root``, recomputed from the changed or unchanged leaf and its way.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col("doc_id").cast("bigint").alias("doc_id"), "digest", "changed")
    # dividing rows into ranges reads them twice: digests, not what they are of
    rows = stored(rows, "digests")
    layers = [_blocks(_placed(rows, ["doc_id", "digest", "changed"]), ["doc_id", "changed"])]
    while layers[-1].where(f"total > {BLOCK}").limit(1).count():
        layers.append(_blocks(_tops(layers[-1]), []))
    of_sources = len(layers)

    subroots = stored(_tops(layers[-1]).select(F.col("tree").alias("source_tree"), F.col("digest").alias("subroot")), "subroots")
    placed = stored(_placed(subroots.select(F.lit("").alias("tree"), "source_tree", F.col("subroot").alias("digest")), ["source_tree"]), "sources")
    layers.append(_blocks(placed, []))
    while layers[-1].where(f"total > {BLOCK}").limit(1).count():
        layers.append(_blocks(_tops(layers[-1]), []))
    root = layers[-1].select(F.element_at("levels", -1)).first()

    ways = layers[-1].select("tree", F.col("block"), F.expr(f"cast(array() as {_WAY}) as way"))
    for number in range(len(layers) - 1, 0, -1):
        ways = stored(layers[number].join(ways, ["tree", "block"]).mapInArrow(_ways, f"tree string, block bigint, way {_WAY}"), "ways")
        if number == of_sources:
            # from places among the sources to the sources themselves
            ways = placed.select("source_tree", F.col("pos").alias("block")).join(ways, "block").select(F.col("source_tree").alias("tree"), F.lit(0).cast("bigint").alias("block"), "way")
    found = layers[0].join(ways, ["tree", "block"]).mapInArrow(
        _versions, "doc_id bigint, tree string, leaf string, proof_sha256 string, copied array<string>, version_root string"
    )
    return (
        found.join(counted_broadcast(subroots.withColumnRenamed("source_tree", "tree")), "tree")
        .select(
            "doc_id",
            F.when(F.col("tree") != "", F.expr("substr(tree, 2)")).alias("source"),
            "leaf",
            "subroot",
            F.lit(root[0] if root else None).cast("string").alias("root"),
            "proof_sha256",
            "copied",
            "version_root",
        )
    )
