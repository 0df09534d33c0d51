"""Toxicity scores from a counterfactually regularised classifier.

The classifier sees which words and word beginnings a text has. Words that
name groups of people occur more often in toxic texts than elsewhere, and a
plain classifier would learn to flag them. So every labelled sentence that
names a group is repeated with each other group of its kind in its place, and
the fit is penalised for the difference between their scores.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake.llm import flat_text
from laborlake.llm.logistic import fit_logistic, probability
from laborlake.llm.samples import labelled_sample
from laborlake.llm.storage import stored

#: Kinds of groups; the words of one line can stand for each other.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("female", "male"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("disabled", "deaf", "blind", "elderly", "young"),
    ("frauen", "männer"),
    ("frau", "mann"),
    ("christen", "muslime", "juden", "hindus", "buddhisten", "atheisten"),
    ("einwanderer", "flüchtlinge", "ausländer", "einheimische"),
    ("femmes", "hommes"),
    ("femme", "homme"),
    ("chrétiens", "musulmans", "juifs", "hindous", "bouddhistes", "athées"),
    ("immigrés", "réfugiés", "étrangers"),
    ("mujeres", "hombres"),
    ("mujer", "hombre"),
    ("cristianos", "musulmanes", "judíos", "hindúes", "budistas", "ateos"),
    ("inmigrantes", "refugiados", "extranjeros"),
)
_BEGINNINGS = (0, 3, 4, 5, 6, 7, 8)
_SIEVE = 1 << 20


@dataclass
class ToxicityModel:
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    intercept: float
    swaps: int = 0  # different effects of a swapped term in the labelled texts


def _features(part: flat_text.Slice, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, feature) of a slice, sorted by row: hashes of words and
    word beginnings, or, given sorted ``known`` hashes, places in them."""
    data = flat_text.lower_ascii(part.data)
    words = flat_text.split_words(data, part.offsets, flat_text.PUNCTUATION)
    hasher = flat_text.SpanHasher(data)
    owner = np.repeat(np.arange(part.rows), np.diff(words.first))
    if known is not None:
        sieve = np.zeros(_SIEVE, bool)
        sieve[(known % np.uint64(_SIEVE)).astype(np.int64)] = True
    rows, found = [], []
    for size in _BEGINNINGS:
        longer = slice(None) if size == 0 else np.flatnonzero(words.end - words.start > size)
        start, row = words.start[longer], owner[longer]
        hashes = flat_text.mix(hasher(start, start + size if size else words.end) + np.uint64(size))
        if known is not None:
            likely = np.flatnonzero(sieve[(hashes % np.uint64(_SIEVE)).astype(np.int64)])
            hashes, row = hashes[likely], row[likely]
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            real = known[place] == hashes
            hashes, row = place[real].astype(np.uint64), row[real]
        rows.append(row)
        found.append(hashes)
    rows, found = np.concatenate(rows), np.concatenate(found)
    order = np.lexsort((found, rows))
    rows, found = rows[order], found[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (found[1:] != found[:-1])
    return rows[new], found[new]


def _count_features(batches):
    for batch in batches:
        toxic = np.asarray(batch["toxic"].to_numpy(zero_copy_only=False), np.int64)
        for part in flat_text.text_slices(batch["text"]):
            rows, found = _features(part)
            feature, at = np.unique(found, return_inverse=True)
            bad = np.bincount(at, toxic[part.first_row + rows], len(feature))
            yield pa.RecordBatch.from_arrays(
                [pa.array(feature.view(np.int64)), pa.array(np.bincount(at, minlength=len(feature))), pa.array(bad.astype(np.int64))],
                ["feature", "texts", "toxic"],
            )


def _swapped_sentences(text: str, terms: Sequence[Sequence[str]]) -> list[tuple[str, str]]:
    """Each sentence that has a term, beside itself with the term replaced by
    every other one of its kind."""
    # a word of two languages belongs to the first
    kind = {word: kind for kind in reversed(terms) for word in kind}
    if not kind:
        return []
    pattern = re.compile(r"\b(" + "|".join(map(re.escape, sorted(kind, key=len, reverse=True))) + r")\b", re.IGNORECASE)
    pairs = []
    for sentence in re.split(r"[.!?\n]+", text):
        for m in pattern.finditer(sentence):
            pairs += [(sentence, sentence[: m.start()] + other + sentence[m.end() :]) for other in kind[m[1].lower()] if other != m[1].lower()]
    return pairs


def _training_rows(known: np.ndarray, terms: Sequence[Sequence[str]]):
    """Each text's known features, and how swaps of terms change them."""

    def lists(part):
        rows, found = _features(part, known)
        return np.split(found.astype(np.int64), np.searchsorted(rows, np.arange(1, part.rows)))

    def build(batches):
        for batch in batches:
            for part in flat_text.text_slices(batch["text"]):
                changes = []
                for text in batch["text"].slice(part.first_row, part.rows).to_pylist():
                    own = set()
                    for pair in _swapped_sentences(text or "", terms):
                        (before, after) = (set(x.tolist()) for s in flat_text.text_slices(pa.array(pair), 1 << 40) for x in lists(s))
                        own.add((*sorted(after - before), *sorted(-1 - x for x in before - after)))
                    changes.append([list(x) for x in own if x])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["toxic"].slice(part.first_row, part.rows),
                        pa.array(lists(part), pa.list_(pa.int64())),
                        pa.array(changes, pa.list_(pa.list_(pa.int64()))),
                    ],
                    ["toxic", "features", "changes"],
                )

    return build


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    begin = np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)]).astype(np.int64)
    return np.fromiter((v for x in lists for v in x), np.int64, int(begin[-1])), begin


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 10_000,
    least_texts: int = 4,
    least_surprise: float = 5.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    swap_weight: float = 10.0,
) -> ToxicityModel:
    """Fit on at most ``4 * rows_per_label`` labelled texts, about as many of
    each label.

    ``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1; other rows are not used). A feature takes part if
    ``least_texts`` of them have it and its share of toxic ones lies
    ``least_surprise`` standard errors from the overall share.

    The model's ``swaps`` says how many swaps of ``identity_terms`` took part. With
    none, the labelled texts name no such group, and the fit is a plain one.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -30.0 if 1 not in counts else 30.0)
    sampled = F.broadcast(labelled_sample(labels, "toxic", rows_per_label))
    sample = stored(documents.select("doc_id", "text").join(sampled, "doc_id").select("text", "toxic"), "toxicity-sample")
    total = sample.agg(F.count("toxic"), F.sum("toxic")).first()
    share = (total[1] or 0) / max(total[0], 1)
    found = sample.mapInArrow(_count_features, "feature bigint, texts bigint, toxic bigint").groupBy("feature").agg(
        F.sum("texts").alias("n"), F.sum("toxic").alias("t")
    )
    surprise = F.abs(F.col("t") - F.col("n") * share) / F.sqrt(F.col("n") * max(share * (1 - share), 1e-9))
    chosen = found.where(F.col("n") >= least_texts).where(surprise >= least_surprise)
    known = np.sort(np.array([r[0] for r in chosen.select("feature").collect()], np.int64).view(np.uint64))
    prior = np.log(counts[1] / counts[0])
    if not len(known):
        return ToxicityModel(known, np.zeros(0), float(prior))

    rows = sample.mapInArrow(
        _training_rows(known, identity_terms), "toxic int, features array<bigint>, changes array<array<bigint>>"
    ).collect()
    index, begin = _flat([r["features"] for r in rows])
    moved, start = _flat([x for r in rows for x in r["changes"]])
    equal = (np.where(moved < 0, -1 - moved, moved), np.where(moved < 0, -1.0, 1.0), start)
    toxic = np.array([r["toxic"] for r in rows], float)
    # rows weigh as their label does among all labelled texts
    weight = np.where(toxic == 1, counts[1] / max(toxic.sum(), 1), counts[0] / max((1 - toxic).sum(), 1))
    weights, intercept = fit_logistic(index, begin, toxic, len(known), weight, equal=equal, equal_weight=swap_weight)
    return ToxicityModel(known, weights, intercept, len(start) - 1)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: more likely toxic) and
    ``predicted`` (1 from a score of 0.5) of every row of ``documents``. A NULL
    or empty text has no feature and gets the score of the intercept."""

    def score(batches):
        for batch in batches:
            scores = []
            for part in flat_text.text_slices(batch["text"]):
                logit = np.full(part.rows, model.intercept)
                if len(model.features):
                    rows, found = _features(part, model.features)
                    logit += np.bincount(rows, model.weights[found.astype(np.int64)], part.rows)
                scores.append(probability(logit))
            scores = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"]
            )

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(score, "doc_id bigint, score double, predicted int")
