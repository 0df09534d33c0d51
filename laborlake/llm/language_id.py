"""Language of every word in code-switched text: a linear-chain conditional
random field.

Each word has affix, n-gram and lexicon (whole-word) features, hashed into one
weight table with a column per language; learned transitions tie neighbouring
words together. The forward-backward algorithm gives each word's probability
of each language, and their mean over a document is the document's mix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake.llm import flat_text
from laborlake.llm.samples import labelled_sample

BUCKETS = 1 << 15
UNDETERMINED = "und"
_LETTER = np.array([c >= 128 or chr(c).isalpha() for c in range(256)])


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # bucket x language
    transitions: np.ndarray  # language x language, log scale


def _feature_spans(start: np.ndarray, end: np.ndarray):
    """Byte ranges of each word that are features: the word, its first and last
    1 to 4 bytes, and three inner trigrams."""
    yield start, end
    for k in (1, 2, 3, 4):
        yield start, np.minimum(start + k, end)
        yield np.maximum(end - k, start), end
    for k in (1, 2, 3):
        yield np.minimum(start + k, end), np.minimum(start + k + 3, end)


def _feature_buckets(data: np.ndarray, start: np.ndarray, end: np.ndarray):
    hasher = flat_text.SpanHasher(data)
    for kind, (a, b) in enumerate(_feature_spans(start, end)):
        yield ((hasher(a, b) + np.uint64(kind * 0x9E3779B1)) % np.uint64(BUCKETS)).astype(np.int32)


def _letter_words(part: flat_text.Slice) -> tuple[np.ndarray, flat_text.Words]:
    """Lower-cased bytes, and the words that have a letter."""
    data = flat_text.lower_ascii(part.data)
    words = flat_text.split_words(data, part.offsets, flat_text.PUNCTUATION)
    letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
    keep = letters[words.end] > letters[words.start]
    start = words.start[keep]
    return data, flat_text.Words(start, words.end[keep], np.searchsorted(start, part.offsets))


def _forward_backward(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Marginals of sequences of one length: time x sequence x language."""
    steps, up = len(emissions), np.exp(transitions)
    forward, backward = np.empty_like(emissions), np.ones_like(emissions)
    for t in range(steps):
        a = emissions[t] if t == 0 else (forward[t - 1] @ up) * emissions[t]
        forward[t] = a / a.sum(-1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        b = (backward[t + 1] * emissions[t + 1]) @ up.T
        backward[t] = b / b.sum(-1, keepdims=True)
    both = forward * backward
    return both / both.sum(-1, keepdims=True)


def fit_language_model(
    labelled: DataFrame,
    per_language: int = 300,
    words: int = 32,
    sequences: int = 9600,
    seed: int = 5,
    most_rows: int = 12_000,
) -> LanguageModel:
    """Learn every language of the rows with ``text`` and ``lang``.

    At most ``2 * per_language`` different texts a language are fetched, fewer of
    each if all languages together exceed ``most_rows``. Training sequences of
    ``words`` words are spliced from random places of texts in different
    languages, so that the transitions learn how text switches.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    sample = labelled_sample(rows, "lang", per_language, most_rows, distinct=True)
    table = sample.toArrow().combine_chunks().sort_by([("lang", "ascending"), ("text", "ascending")])
    languages = sorted(set(table["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((0, 0), np.float32))
    label = np.searchsorted(languages, table["lang"].to_pylist())
    features, owner = [], []
    for part in flat_text.text_slices(table["text"]):
        data, found = _letter_words(part)
        features.append(np.stack(list(_feature_buckets(data, found.start, found.end)), 1))
        owner.append(np.repeat(label[part.first_row : part.first_row + part.rows], np.diff(found.first)))
    features, owner = np.concatenate(features), np.concatenate(owner)
    n = len(languages)
    weights, transitions = np.zeros((BUCKETS, n)), np.zeros((n, n))
    if not len(owner):
        return LanguageModel(languages, weights.astype(np.float32), transitions.astype(np.float32))

    random = np.random.default_rng(seed)
    by_language = [np.flatnonzero(owner == k) for k in range(n)]
    present = [k for k in range(n) if len(by_language[k])]
    spread, spread_t = np.full_like(weights, 1e-3), np.full_like(transitions, 1e-3)
    batch = 160
    for _ in range(sequences // batch):
        # up to two switches in each sequence, at random places
        cuts = np.sort(random.integers(0, 2 * words, (batch, 2)), 1)
        piece = (np.arange(words)[:, None] >= cuts[:, 0]) + (np.arange(words)[:, None] >= cuts[:, 1]).astype(int)
        of_piece = random.choice(present, (batch, 3))
        y = of_piece[np.arange(batch), piece]
        begin = random.integers(0, 1 << 40, (batch, 3))[np.arange(batch), piece] + np.arange(words)[:, None]
        at = np.empty_like(y)
        for k in present:
            at[y == k] = by_language[k][begin[y == k] % len(by_language[k])]
        index = features[at]
        score = weights[index].sum(2)
        marginals = _forward_backward(np.exp(score - score.max(-1, keepdims=True)), transitions)
        error = (np.eye(n)[y] - marginals) / batch
        flat = index.reshape(-1)
        gradient = np.stack([np.bincount(flat, np.repeat(error[..., k].reshape(-1), index.shape[2]), BUCKETS) for k in range(n)], 1)
        # expected transitions from neighbouring marginals
        pairs = np.einsum("tbi,tbj->ij", np.eye(n)[y[:-1]], np.eye(n)[y[1:]])
        up, before, after = np.exp(transitions), marginals[:-1].reshape(-1, n), marginals[1:].reshape(-1, n)
        guess = up * ((before / ((before @ up) * after).sum(1, keepdims=True)).T @ after)
        pairs = (pairs - guess) / batch
        spread += gradient**2
        spread_t += pairs**2
        weights += 0.3 * gradient / np.sqrt(spread)
        transitions += 0.05 * pairs / np.sqrt(spread_t)
    return LanguageModel(languages, weights.astype(np.float32), transitions.astype(np.float32))


def _document_mix(model: LanguageModel, part: flat_text.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Mean word marginals of each row, and its number of words."""
    data, words = _letter_words(part)
    count = np.diff(words.first)
    n = len(model.languages)
    scores = np.zeros((len(words.start), n), np.float32)
    for bucket in _feature_buckets(data, words.start, words.end):
        scores += model.weights[bucket]
    emissions = np.exp(scores - scores.max(1, keepdims=True)) if len(scores) else scores
    # longest first: the rows that still have a word at step t are the first ones
    order = np.argsort(-count, kind="stable")
    first, length = words.first[:-1][order], count[order]
    alive = np.searchsorted(-length, -np.arange(1, (length.max() if len(length) else 0) + 1), "right")
    up = np.exp(model.transitions)
    forward = np.empty_like(emissions)
    total = np.zeros((part.rows, n), np.float64)
    state = np.ones((part.rows, n), np.float32)
    for t, k in enumerate(alive):
        at = first[:k] + t
        state = emissions[at] * (state[:k] @ up if t else 1)
        state /= state.sum(1, keepdims=True)
        forward[at] = state
    state = np.ones((0, n), np.float32)
    for t in range(len(alive) - 1, -1, -1):
        k = alive[t]
        at = first[:k] + t
        state = np.concatenate([state, np.ones((k - len(state), n), np.float32)])
        marginal = forward[at] * state
        total[:k] += marginal / marginal.sum(1, keepdims=True)
        state = (state * emissions[at]) @ up.T
        state /= state.sum(1, keepdims=True)
    mix = np.zeros_like(total)
    mix[order] = total / np.maximum(length, 1)[:, None]
    return mix, count


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``documents``, which
    needs ``text`` and may have any other column (a column of either new name
    is replaced).

    ``lang_pred`` is the language with the largest mean probability over all
    words of the text and ``score`` that mean, 0 to 1. A text that is NULL or
    has no letter is ``und`` with score 0, and so is every text if the model
    knows no language.
    """

    def label(batches):
        for batch in batches:
            names, scores = [], []
            # every word has a score for each language
            for part in flat_text.text_slices(batch["text"], min(1 << 21, (1 << 26) // max(len(model.languages), 1))):
                if not model.languages:
                    names += [UNDETERMINED] * part.rows
                    scores += [0.0] * part.rows
                    continue
                mix, count = _document_mix(model, part)
                for r in range(part.rows):
                    text = part.data[part.offsets[r] : part.offsets[r + 1]]
                    known = count[r] > 0 and (_LETTER[:128][text[text < 128]].any() or any(map(str.isalpha, text.tobytes().decode("utf-8", "ignore"))))
                    best = int(mix[r].argmax())
                    names.append(model.languages[best] if known else UNDETERMINED)
                    scores.append(float(min(mix[r][best], 1.0)) if known else 0.0)
            new = {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())}
            old = {name: batch[name] for name in batch.schema.names}
            yield pa.RecordBatch.from_pydict(old | new)

    rest = documents.drop("lang_pred", "score")
    schema = rest.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    for field in schema.fields:
        field.nullable = True
    return rest.mapInArrow(label, schema)
