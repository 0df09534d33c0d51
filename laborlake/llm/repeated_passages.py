"""Passages that repeat across documents, found by content-defined chunking.

A gear hash rolls over each text's words, and a text is cut wherever the
smallest hash within reach changes. Each run of ``least_words`` words so belongs
to one chunk, named by that smallest hash, and equal runs belong to chunks of
the same name, wherever they stand. Where all chunks of a name are equal, so are
their runs; where they differ, the runs themselves are compared. A run belongs
to the document of smallest id that has it, and is a repeat in every other one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborlake.llm import flat_text
from laborlake.llm.storage import stored

_SPANS = "doc_id bigint, name bigint, start int, size int, word int, words int, digest bigint"


def _runs(hasher: flat_text.SpanHasher, words: flat_text.Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every run of ``length`` words within a row, and the smallest
    gear hash in it. The hash h = 2 h + gear[word] is kept to so few words that
    several fit into the run."""
    begin = np.arange(max(len(words.start) - length + 1, 0))
    row = np.searchsorted(words.first, begin, "right")
    begin = begin[row == np.searchsorted(words.first, begin + length - 1, "right")]
    if not len(begin):
        return begin, np.zeros(0, np.uint64)
    gear, window = hasher(words.start, words.end), max(2 * length // 5, 1)
    rolling = np.zeros(max(len(gear) - window + 1, 0), np.uint64)
    for k in range(window):
        rolling += gear[window - 1 - k : len(gear) - k] << np.uint64(k)
    rolling = flat_text.mix(rolling)
    smallest = np.full(len(begin), np.iinfo(np.uint64).max, np.uint64)
    for k in range(length - window + 1):
        np.minimum(smallest, rolling[begin + k], out=smallest)
    return begin, smallest


def _spans(length: int, single: bool):
    """Chunks of each text or, if ``single``, the runs of the chunks whose names
    are in the column ``names``."""

    def cut(batches):
        for batch in batches:
            for part in flat_text.text_slices(batch["text"]):
                words, hasher = flat_text.split_words(part.data, part.offsets), flat_text.SpanHasher(part.data)
                begin, name = _runs(hasher, words, length)
                row = np.searchsorted(words.first, begin, "right") - 1
                if single:
                    wanted = np.isin(name.view(np.int64), batch["names"].slice(part.first_row, part.rows).flatten().to_numpy())
                    begin, name, row = begin[wanted], name[wanted], row[wanted]
                    last = begin
                else:
                    new = np.ones(len(begin), bool)
                    new[1:] = (name[1:] != name[:-1]) | (row[1:] != row[:-1])
                    last = begin[np.append(new[1:], True)] if len(begin) else begin
                    begin, name, row = begin[new], name[new], row[new]
                start, end = words.start[begin], words.end[last + length - 1]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(part.first_row, part.rows).take(pa.array(row)),
                        pa.array(name.view(np.int64)),
                        pa.array((start - part.offsets[row]).astype(np.int32)),
                        pa.array((end - start).astype(np.int32)),
                        pa.array((begin - words.first[row]).astype(np.int32)),
                        pa.array((last + length - begin).astype(np.int32)),
                        pa.array(hasher(start, end).view(np.int64)),
                    ],
                    ["doc_id", "name", "start", "size", "word", "words", "digest"],
                )

    return cut


def _repeats(documents: DataFrame, least_words: int) -> DataFrame:
    """Spans of ``least_words`` words or more that a document of smaller id,
    ``owner``, has too. They overlap, and cover all words that repeat."""
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    # cut twice rather than stored: chunks take more room than the texts do
    chunks = texts.mapInArrow(_spans(least_words, False), _SPANS)
    names = chunks.groupBy("name").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"), (F.min("digest") != F.max("digest")).alias("differ"))
    shared = chunks.join(names.where("owner < last").drop("last"), "name").where("differ or doc_id > owner")
    shared = stored(shared, "shared-chunks")

    unsure = shared.where("differ").groupBy("doc_id").agg(F.collect_set("name").alias("names"))
    runs = texts.join(unsure, "doc_id").mapInArrow(_spans(least_words, True), _SPANS).drop("name")
    owners = runs.groupBy("digest").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("owner < last").drop("last")
    repeated = runs.join(owners, "digest").where("doc_id > owner")
    return shared.where("not differ").select(repeated.columns).unionByName(repeated)


def repeated_passages(documents: DataFrame, least_words: int = 20) -> DataFrame:
    """One row per passage that a document (``doc_id``, ``text``) repeats from
    documents of smaller id: ``doc_id``, ``start`` and ``size`` in UTF-8 bytes,
    ``words``, and ``owner_doc_ids``, the documents that have it first.

    Every passage of ``least_words`` whole words or more is found, from its
    first word to its last. Passages that overlap are one. Repeats within one
    document are left alone, and so are rows without a doc_id. Rows that share
    a doc_id count as one document.
    """
    before = Window.partitionBy("doc_id").orderBy("start", "size")
    reached = F.max(F.col("start") + F.col("size")).over(before.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("start") > F.coalesce(reached, F.lit(-1)), F.col("start"))
    return (
        _repeats(documents, least_words)
        .withColumn("begins", begins)
        .withColumn("run", F.max("begins").over(before))
        .groupBy("doc_id", F.col("run").alias("start"))
        .agg(
            (F.max(F.col("start") + F.col("size")) - F.min("start")).alias("size"),
            (F.max(F.col("word") + F.col("words")) - F.min("word")).cast("bigint").alias("words"),
            F.sort_array(F.collect_set("owner")).alias("owner_doc_ids"),
        )
    )


def _without(batches):
    for batch in batches:
        texts = []
        for part in flat_text.text_slices(batch["text"]):
            old, cuts = batch["text"].slice(part.first_row, part.rows), batch["cuts"].slice(part.first_row, part.rows)
            found = cuts.flatten()
            if not len(found):
                texts.append(old)
                continue
            row = np.repeat(np.arange(part.rows), pc.list_value_length(cuts).fill_null(0).to_numpy())
            start, size, digest = (found.field(k).to_numpy() for k in range(3))
            start = part.offsets[row] + start
            end = start + size
            # rows that share a doc_id can differ in text
            own = np.flatnonzero(end <= part.offsets[row + 1])
            own = own[flat_text.SpanHasher(part.data)(start[own], end[own]).view(np.int64) == digest[own]]
            size = len(part.data) + 1
            keep = np.cumsum(np.bincount(start[own], minlength=size) - np.bincount(end[own], minlength=size))[:-1] == 0
            offsets = np.concatenate([[0], np.cumsum(keep)])[part.offsets]
            rest = pa.LargeStringArray.from_buffers(part.rows, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(part.data[keep]))
            texts.append(pc.if_else(old.is_valid(), rest.cast(old.type), old))
        columns = {name: batch[name] for name in batch.schema.names if name != "cuts"}
        columns["text"] = pa.concat_arrays(texts) if texts else batch["text"]
        yield pa.RecordBatch.from_pydict(columns)


def remove_repeated_passages(documents: DataFrame, least_words: int = 20) -> DataFrame:
    """``documents`` with every passage that ``repeated_passages`` finds cut out
    of the text; all columns and rows stay, and other texts are unchanged."""
    cuts = _repeats(documents, least_words).groupBy(F.col("doc_id").alias("cut_id")).agg(F.collect_list(F.struct("start", "size", "digest")).alias("cuts"))
    joined = documents.join(cuts, F.col("doc_id") == F.col("cut_id"), "left").drop("cut_id")
    return joined.mapInArrow(_without, documents.schema)
