"""Test items that long documents contain, by MinHash containment search.

An item of n distinct shingles is sketched by its smallest hashes. A document
that contains 80% of the item lacks at most n / 5 shingles, so a sketch of one
more than that always has a hash that the document has too. Items are
partitioned by size, and each partition uses the sketch its largest items need:
short items cost few hashes, and long documents are searched shingle by
shingle, where a signature of the whole document would drown a short item.
Every match is verified by exact shingle containment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.llm.storage import stored
from laborlake.operators.joins import counted_broadcast


def word_shingles(text: str, size: int) -> Column:
    """Hashes of every run of ``size`` words, in lower case and without
    punctuation; fewer words are one shingle, no words none."""
    words = F.filter(F.split(F.lower(F.col(text).cast("string")), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    runs = F.transform(
        F.array(words),
        lambda w: F.when(F.size(w) > 0, F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - size + 1, F.lit(1))), lambda i: F.xxhash64(F.slice(w, i, size)))),
    )
    return F.coalesce(runs[0], F.array().cast("array<bigint>"))


def contained_items(documents: DataFrame, items: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Pairs of a document and an item of which it has at least ``percent`` % of
    the distinct ``shingle_words``-word shingles.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; further columns are not read. Returns ``doc_id``, ``item_id``,
    ``shared`` and ``shingles`` (the item's shingles found, and all of them), one row
    per pair even if rows repeat. An item of fewer words than a shingle is only
    found as a document's whole text; NULL and blank texts contain nothing and
    are contained in nothing. Rows without an id are not searched.
    """
    items = items.where("item_id is not null").select("item_id", F.array_distinct(word_shingles("text", shingle_words)).alias("item"))
    items = stored(items.where(F.size("item") > 0).distinct().withColumn("version", F.monotonically_increasing_id()), "items")
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("item"))))
    sketch = F.floor(largest * (100 - percent) / 100).cast("int") + 1
    probes = items.select("version", F.explode(F.slice(F.array_sort("item"), 1, sketch)).alias("shingle"))

    texts = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    searched = texts.select("doc_id", F.explode(word_shingles("text", shingle_words)).alias("shingle"))
    found = stored(searched.join(counted_broadcast(probes), "shingle").select("doc_id", "version").distinct(), "candidates")

    candidates = counted_broadcast(found.select("doc_id").distinct(), 1_000_000)
    whole = texts.join(candidates, "doc_id", "left_semi").select("doc_id", word_shingles("text", shingle_words).alias("document"))
    shared = F.size(F.array_intersect("item", "document"))
    return (
        whole.join(found, "doc_id")
        .join(counted_broadcast(items, 100_000), "version")
        .select("doc_id", "item_id", shared.alias("shared"), F.size("item").alias("shingles"))
        .where(F.col("shared") * 100 >= F.col("shingles") * percent)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct(F.col("shared") / F.col("shingles"), "shared", "shingles")).alias("best"))
        .select("doc_id", "item_id", "best.shared", "best.shingles")
    )
