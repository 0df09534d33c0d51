from hashlib import sha256

from pyspark.sql import functions as F

from laborlake.llm.manifest import manifest_versions, row_digest

from .texts import odd_documents

SCHEMA = "source string, doc_id bigint, digest string, changed string, tree string, pos int"


def digest(text):
    return sha256(text.encode()).hexdigest()


def climb(nodes):
    """All levels above ``nodes``, in runs of 16."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def fold(levels, place, node):
    """The top of a tree after a node changed, and all nodes beside its way."""
    beside = ""
    for level in levels[:-1]:
        run = level[place // 16 * 16 :][:16]
        left, right = "".join(run[: place % 16]), "".join(run[place % 16 + 1 :])
        node, beside, place = digest(left + node + right), beside + left + right, place // 16
    return node, beside


def test_manifest_and_versions_match_a_plain_tree(spark):
    sizes = {None: 3, "": 1, "big": 9_000, "block": 4_096, "é": 17, "Z": 16} | {f"host{k}": 1 + k % 3 for k in range(20)}
    sources = {s: [(s, 5 * i, digest(f"{s} {i}"), digest(f"changed {s} {i}") if i % 3 == 1 else None, "t", 1) for i in range(n)] for s, n in sizes.items()}
    got = manifest_versions(spark.createDataFrame([r for rows in sources.values() for r in rows], SCHEMA).repartition(5))
    rows = {(r["source"], r["doc_id"]): r for r in got.collect()}

    trees = {s: climb([r[2] for r in sources[s]]) for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))}
    top = climb([t[-1][0] for t in trees.values()])
    assert len(rows) == sum(sizes.values()) and {r["root"] for r in rows.values()} == {top[-1][0]}
    for number, (source, levels) in enumerate(trees.items()):
        for i, (_, doc_id, leaf, changed, *_) in enumerate(sources[source]):
            if 100 < i < len(levels[0]) - 100 and i % 97:
                continue
            row = rows[source, doc_id]
            below, beside = fold(levels, i, changed or leaf)
            root, above = fold(top, number, below)
            assert (row["leaf"], row["subroot"], row["proof_sha256"], row["version_root"]) == (leaf, levels[-1][0], digest(beside + above), root)
            assert (root == top[-1][0]) == (changed is None) == (row["copied"] is None)
            if changed:
                assert row["copied"][-1] == root and len(row["copied"]) == len(levels) + len(top) - 2


def test_row_digest_and_odd_rows(spark):
    row = spark.createDataFrame([(7, None, "é:1", "")], "a bigint, b string, c string, d string").select(row_digest("a", "b", "c", "d").alias("h"))
    assert row.first()["h"] == digest("1:7-4:é:10:")
    table = odd_documents(spark)
    leaves = table.select("*", row_digest("doc_id", "text").alias("digest"), F.lit(None).cast("string").alias("changed"))
    rows = manifest_versions(leaves).collect()
    assert len(rows) == table.count() and all(r["version_root"] == r["root"] for r in rows)
    assert manifest_versions(leaves.limit(0)).count() == 0
    one = manifest_versions(leaves.where("doc_id = 0")).first()
    assert one["leaf"] == one["subroot"] == one["root"] == one["version_root"] and one["proof_sha256"] == digest("")
