"""I-Match fingerprints of documents, robust to partial edits.

A document keeps its distinct terms within a band of inverse document
frequency: neither common words nor rare ones. A single hash of those terms
would change with every edit, so the terms are hashed once for each of several
randomised subsets of the lexicon. A subset gives equal hashes if the edit
touches none of its terms. Subsets come in levels, each half as dense as the one
before; a document uses the three levels that hold a few of its terms.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.llm import flat_text

SUBSETS = 24
LEVELS = 3


def _terms(texts: pa.Array):
    """(row, sorted distinct terms) of every row, as 64-bit hashes."""
    for part in flat_text.text_slices(texts):
        data = flat_text.lower_ascii(part.data)
        words = flat_text.split_words(data, part.offsets, flat_text.PUNCTUATION)
        hashes = flat_text.SpanHasher(data)(words.start, words.end)
        for r in range(part.rows):
            yield np.unique(hashes[words.first[r] : words.first[r + 1]])


def _count_terms(batches):
    for batch in batches:
        found = list(_terms(batch["text"]))
        if found:
            term, count = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(count.astype(np.int64))], ["term", "documents"])


def term_lexicon(documents: DataFrame, least_share: float = 0.0005, most_share: float = 0.05) -> np.ndarray:
    """Sorted hashes of the terms that between ``least_share`` and
    ``most_share`` of all documents contain, counted over every text.

    However large the corpus, there are at most (mean distinct terms of a
    document) / ``least_share`` of them, 650,000 for texts of 325 terms, so the
    lexicon can go to every task.
    """
    texts = documents.select(F.col("text").cast("string").alias("text"))
    total = texts.count()
    counts = texts.mapInArrow(_count_terms, "term bigint, documents bigint").groupBy("term").agg(F.sum("documents").alias("n"))
    inside = counts.where(F.col("n").between(least_share * total, max(most_share * total, 1)))
    return np.sort(inside.select("term").toArrow()["term"].to_numpy().view(np.uint64))


def _fingerprint(terms: np.ndarray, seeds: np.ndarray) -> str:
    level = int(np.log2(max(len(terms), 1)))
    drawn = flat_text.mix(terms[:, None] + seeds)
    out = np.zeros((LEVELS, SUBSETS), np.uint64)
    for k in range(LEVELS):
        # a subset of level l has the terms whose draw starts with l zero bits
        member = drawn < np.uint64((1 << (64 - level - k)) - 1)
        out[k] = np.where(member, flat_text.mix(drawn), np.uint64(0)).sum(0, dtype=np.uint64)
        out[k] = np.where(member.any(0), np.maximum(out[k] >> np.uint64(48), 1), 0)
    return f"{level:02x}" + out.astype(">u2").tobytes().hex()


def fingerprint_texts(texts: pa.Array, lexicon: np.ndarray) -> list[str]:
    """Fingerprints of the texts of one Arrow batch; see ``add_fingerprints``."""
    seeds = np.random.default_rng(3).integers(1, 2**63, SUBSETS, dtype=np.uint64)
    prints = []
    for terms in _terms(texts):
        if len(lexicon) and len(terms):
            kept = terms[lexicon[np.minimum(np.searchsorted(lexicon, terms), len(lexicon) - 1)] == terms]
            terms = kept if len(kept) else terms
        prints.append(_fingerprint(terms, seeds))
    return prints


def add_fingerprints(documents: DataFrame, lexicon: np.ndarray, column: str = "fingerprint") -> DataFrame:
    """``documents`` (needs ``text``) with a fingerprint in ``column``, which it
    replaces if it exists.

    A fingerprint is a string of hexadecimal digits: the first level, then a
    four-digit hash per subset, 0000 where the document has no term of the subset. A
    text without any term of the lexicon uses all its terms; NULL reads as an
    empty text, whose hashes are all 0000. Equal texts get equal fingerprints.
    """

    def add(batches):
        for batch in batches:
            prints = pa.array(fingerprint_texts(batch["text"], lexicon), pa.string())
            yield pa.RecordBatch.from_pydict({n: batch[n] for n in batch.schema.names} | {column: prints})

    rest = documents.drop(column)
    return rest.mapInArrow(add, rest.withColumn(column, F.lit("").cast("string")).schema)


def compare_fingerprints(a: Sequence[str], b: Sequence[str]) -> np.ndarray:
    """``likeness`` of each pair of fingerprints."""

    def read(prints):
        if not len(prints):
            return np.zeros(0, int), np.zeros((0, LEVELS, SUBSETS), int)
        raw = np.frombuffer(bytes.fromhex("".join(prints)), np.uint8).reshape(len(prints), -1)
        return raw[:, 0].astype(int), raw[:, 1:].copy().view(">u2").reshape(-1, LEVELS, SUBSETS)

    (level_a, x), (level_b, y) = read(a), read(b)
    equal, used = np.zeros(len(a)), np.zeros(len(a))
    for apart in range(1 - LEVELS, LEVELS):
        rows = np.flatnonzero(level_b - level_a == apart)
        left = x[rows, max(apart, 0) : LEVELS + min(apart, 0)]
        right = y[rows, max(-apart, 0) : LEVELS - max(apart, 0)]
        some = (left > 0) | (right > 0)
        used[rows] = some.sum((1, 2))
        equal[rows] = (some & (left == right)).sum((1, 2))
    return np.where(used > 0, equal / np.maximum(used, 1), np.array([x == y for x, y in zip(a, b)], float))


def likeness(a: str, b: str) -> Column:
    """Share of equal hashes between two fingerprint columns, over the subsets
    that either document has a term of: 1 for equal fingerprints, 0 for documents
    whose sizes differ more than their levels cover."""
    return F.pandas_udf(lambda x, y: pd.Series(compare_fingerprints(x, y)), "double")(a, b)
