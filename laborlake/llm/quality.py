"""Document quality by co-training two classifiers.

One classifier sees statistics of the text, the other only the page's metadata
(source, declared language, length). In each round either one labels those of
all unlabelled documents that it is sure of for the other to learn from; only
sums over them leave the executors. At the end
both views' scores are calibrated together on labelled rows that neither saw.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.llm import flat_text
from laborlake.llm.logistic import fit_logistic, probability
from laborlake.llm.samples import labelled_sample
from laborlake.llm.storage import stored

_BINS = 16
_SOURCES, _LANGUAGES, _LENGTHS = 1024, 64, 32
_METADATA_SIZE = _SOURCES + _LANGUAGES + _LENGTHS
_UPPER, _DIGIT, _SYMBOL = (np.array([test(chr(c)) and c < 128 for c in range(256)]) for test in (str.isupper, str.isdigit, lambda c: c in "#$%&*+/<=>@[\\]^_`{|}~"))
STATISTICS = 10
_TEXT_SIZE = STATISTICS * _BINS


@dataclass
class QualityModel:
    edges: np.ndarray  # statistic x inner bin edges
    text: tuple[np.ndarray, float]
    metadata: tuple[np.ndarray, float]
    combination: np.ndarray  # intercept, weight of either view


def _content_statistics(part: flat_text.Slice) -> np.ndarray:
    """Row x statistic."""
    data, offsets = part.data, part.offsets
    words = flat_text.split_words(data, offsets)
    hashes = flat_text.SpanHasher(flat_text.lower_ascii(data))(words.start, words.end)
    size, count = np.maximum(np.diff(offsets), 1), np.diff(words.first)

    def per_row(marks: np.ndarray, begin: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[begin])

    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(words.first[:-1], words.first[1:])])
    last = data[np.maximum(words.end - 1, 0)] if len(data) else np.zeros(0, np.uint8)
    some = np.maximum(count, 1)
    return np.stack(
        [
            per_row(_UPPER[data], offsets) / size,
            per_row(_DIGIT[data], offsets) / size,
            per_row(_SYMBOL[data], offsets) / size,
            per_row(data == ord("!"), offsets) / size,
            per_row(data == ord("\n"), offsets) / some,
            per_row(again, words.first) / some,
            distinct / np.sqrt(some),
            per_row(_SYMBOL[last], words.first) / some,
            per_row(words.end - words.start, words.first) / some,
            np.log1p(count),
        ],
        1,
    )


def _text_index(statistics: np.ndarray, edges: np.ndarray) -> np.ndarray:
    bins = [np.searchsorted(edges[k], statistics[:, k], "right") + k * _BINS for k in range(STATISTICS)]
    return np.stack(bins, 1)


def _metadata() -> Column:
    """Places of a row's source, language and length among the metadata features."""
    source = F.pmod(F.crc32(F.coalesce(F.col("source").cast("string"), F.lit(""))), F.lit(_SOURCES))
    language = F.pmod(F.crc32(F.coalesce(F.col("lang").cast("string"), F.lit(""))), F.lit(_LANGUAGES)) + _SOURCES
    length = F.least(F.floor(F.log2(F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1))) * 1.5), F.lit(_LENGTHS - 1))
    return F.array(*[c.cast("int") for c in (source, language, length + _SOURCES + _LANGUAGES)])


def _matrix(lists: pa.Array) -> np.ndarray:
    """Lists of one length as rows."""
    return lists.flatten().to_numpy().reshape(len(lists), -1) if len(lists) else np.zeros((0, 1), np.int32)


def _logit(index: np.ndarray, model: tuple[np.ndarray, float]) -> np.ndarray:
    return model[0][index].sum(1) + model[1]


def _fit_metadata(index: np.ndarray, target: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit on ``count`` documents of each row with both classes at equal weight,
    so that a view that knows nothing is sure of nothing."""
    weight = count / np.maximum(np.bincount(target.astype(int), count, 2), 1)[target.astype(int)]
    begin = np.arange(len(target) + 1) * index.shape[1]
    return fit_logistic(index.reshape(-1), begin, target, _METADATA_SIZE, weight, ridge=1e-3)


def _taught(index: np.ndarray, teachers: list[tuple[np.ndarray, float]], sure: float) -> np.ndarray:
    """The label that the first sure one of a view's models gives, -1 without one."""
    label = np.full(len(index), -1.0)
    for model in reversed(teachers):
        p = probability(_logit(index, model))
        certain = np.abs(p - 0.5) >= sure - 0.5
        label[certain] = p[certain] > 0.5
    return label


def _newton_sums(index: np.ndarray, target: np.ndarray, share: np.ndarray, model: tuple[np.ndarray, float]) -> np.ndarray:
    """Slope and, below it, curvature of the text view's loss; the last feature
    is the intercept. ``share`` is the weight of a document of either class."""
    x = np.zeros((len(index), _TEXT_SIZE + 1))
    x[np.arange(len(index))[:, None], index] = 1
    x[:, -1] = 1
    p, weight = probability(_logit(index, model)), share[target.astype(int)]
    return np.concatenate([((p - target) * weight @ x)[None], (x * (p * (1 - p) * weight)[:, None]).T @ x])


def _fit_text(
    index: np.ndarray, target: np.ndarray, others: DataFrame, teachers: list, taught: np.ndarray, sure: float, model: tuple[np.ndarray, float]
) -> tuple[np.ndarray, float]:
    """Newton's method from ``model`` on labelled rows and on all ``others`` that
    the metadata view has labelled, ``taught`` of either class. Both classes
    have equal weight."""
    share = 0.5 / np.maximum(np.bincount(target.astype(int), minlength=2) + taught, 1)
    ridge = np.append(np.full(_TEXT_SIZE, 1e-3), 1e-6)
    for _ in range(4 if taught.any() else 20):

        def sums(batches, model=model):
            total = np.zeros((_TEXT_SIZE + 2, _TEXT_SIZE + 1))
            for batch in batches:
                label = _taught(_matrix(batch["metadata"]), teachers, sure)
                total += _newton_sums(_matrix(batch["bins"])[label >= 0], label[label >= 0], share, model)
            cell = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), pa.array(total.reshape(-1)[cell])], ["cell", "value"])

        total = _newton_sums(index, target, share, model)
        if taught.any():
            found = others.mapInArrow(sums, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
            total += np.bincount(found["cell"], found["value"], total.size).reshape(total.shape)
        weights = np.append(*model)
        step = np.linalg.solve(total[1:] + np.diag(ridge), total[0] + ridge * weights)
        # far from the optimum a full step can overshoot
        weights = weights - step * min(1.0, 2 / max(np.abs(step).max(), 1e-9))
        model = weights[:-1], float(weights[-1])
        if np.abs(step).max() < 0.05:
            break
    return model


def _calibrate(logits: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logistic regression on both views' logits by Newton's method."""
    x, w = np.concatenate([np.ones((len(logits), 1)), logits], 1), np.array([0.0, 0.5, 0.5])
    for _ in range(25):
        p = probability(x @ w)
        slope = x.T @ (p - target) + 0.1 * w
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
    return w


def _statistics_rows(batches):
    for batch in batches:
        found = [_content_statistics(part) for part in flat_text.text_slices(batch["text"])]
        flat = np.concatenate(found).reshape(-1) if found else np.zeros(0)
        lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, STATISTICS, dtype=np.int32), flat)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["metadata"], lists], ["doc_id", "metadata", "statistics"])


def _binned(edges: np.ndarray):
    def place(batches):
        for batch in batches:
            bins = _text_index(_matrix(batch["statistics"]), edges).astype(np.int32) if len(batch) else np.zeros((0, STATISTICS), np.int32)
            lists = pa.ListArray.from_arrays(np.arange(0, bins.size + 1, STATISTICS, dtype=np.int32), bins.reshape(-1))
            yield pa.RecordBatch.from_arrays([batch["metadata"], lists], ["metadata", "bins"])

    return place


def fit_quality(documents: DataFrame, labels: DataFrame, rows_per_label: int = 5000, rounds: int = 5, sure: float = 0.95) -> QualityModel | None:
    """Co-train on at most ``4 * rows_per_label`` labelled documents and all
    unlabelled ones; None if the labels do not have both values.

    ``documents`` has ``doc_id``, ``text``, ``source`` and ``lang``; ``labels`` has
    ``doc_id`` and ``quality`` (1 good, 0 bad; other rows are not used).
    """
    labels = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("doc_id is not null and quality in (0, 1)")
    chosen = F.broadcast(labelled_sample(labels, "quality", rows_per_label))
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), _metadata().alias("metadata"))
    rows = stored(rows.mapInArrow(_statistics_rows, "doc_id bigint, metadata array<int>, statistics array<double>"), "quality-statistics")
    sample = rows.join(chosen, "doc_id").select("metadata", "quality", "statistics").toPandas()
    if sample["quality"].nunique() < 2:
        return None
    sample = sample.iloc[np.lexsort([[str(list(x)) for x in sample["statistics"]]])]
    inner = [k / _BINS for k in range(1, _BINS)]
    edges = np.array(rows.agg(*[F.percentile_approx(F.col("statistics")[k], inner, 1000) for k in range(STATISTICS)]).first(), float)
    others = stored(rows.join(labels.select("doc_id"), "doc_id", "left_anti").mapInArrow(_binned(edges), "metadata array<int>, bins array<int>"), "quality-unlabelled")
    pages = others.groupBy("metadata").count().toPandas()
    page_index = np.array(pages["metadata"].tolist(), int).reshape(len(pages), 3)

    target = sample["quality"].to_numpy(float)
    views = _text_index(np.stack(sample["statistics"]), edges), np.stack(sample["metadata"])
    kept_back = np.arange(len(target)) % 4 == 0
    text_index, metadata_index, known = views[0][~kept_back], views[1][~kept_back], target[~kept_back]
    text_models, metadata_models = [], []
    for _ in range(rounds + 1):
        label = _taught(page_index, metadata_models, sure)
        taught = np.array([pages["count"][label == k].sum() for k in (0, 1)])
        start = text_models[-1] if text_models else (np.zeros(_TEXT_SIZE), 0.0)
        text = _fit_text(text_index, known, others, list(metadata_models), taught, sure, start)

        def by_text(batches, teachers=tuple(text_models)):
            for batch in batches:
                found = _taught(_matrix(batch["bins"]), teachers, sure)
                yield pa.RecordBatch.from_arrays([batch["metadata"], pa.array(found)], ["metadata", "label"])

        index, labelled, count = metadata_index, known, np.ones(len(known))
        if text_models:
            found = others.mapInArrow(by_text, "metadata array<int>, label double").where("label >= 0").groupBy("metadata", "label").count()
            found = found.orderBy("metadata", "label").toPandas()
            index = np.concatenate([index, np.array(found["metadata"].tolist(), int).reshape(len(found), 3)])
            labelled, count = np.append(known, found["label"]), np.append(count, found["count"])
        text_models.append(text)
        metadata_models.append(_fit_metadata(index, labelled, count))
    models = text_models[-1], metadata_models[-1]
    logits = np.stack([_logit(view, model) for view, model in zip(views, models)], 1)
    return QualityModel(edges, *models, _calibrate(logits[kept_back], target[kept_back]))


def score_quality(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id``, ``text_score``, ``metadata_score``, ``score`` (0 to 1, higher:
    better) and ``predicted`` (1 from a score of 0.5) of every row. Without a
    model all scores are 0.5. NULL texts read as empty, NULL metadata as a value
    of its own."""

    def score(batches):
        for batch in batches:
            columns = [np.full(len(batch), 0.5) for _ in range(3)]
            if model is not None and len(batch):
                found = np.concatenate([_content_statistics(part) for part in flat_text.text_slices(batch["text"])])
                metadata = batch["metadata"].flatten().to_numpy().reshape(len(batch), -1)
                text, page = _logit(_text_index(found, model.edges), model.text), _logit(metadata, model.metadata)
                both = model.combination[0] + model.combination[1] * text + model.combination[2] * page
                columns = [probability(x) for x in (text, page, both)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, columns), pa.array((columns[2] >= 0.5).astype(np.int32))],
                ["doc_id", "text_score", "metadata_score", "score", "predicted"],
            )

    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), _metadata().alias("metadata"))
    return rows.mapInArrow(score, "doc_id bigint, text_score double, metadata_score double, score double, predicted int")
