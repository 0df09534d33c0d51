"""Pack documents into training sequences of several context sizes.

Every document is encoded and cut into whole windows of the longest context;
what is left is routed to the smallest context, or tier, that holds it. Tiers are packed
from the longest to the shortest: a document opens a window, the longest waiting
ones that fit close its gap, and the last few tokens of the gap are cut from the
shortest one that does not. So every window is full, but for one at most at the
end of each task.

A training step takes sequences of one context. They are dealt to steps so that
each step has the same number of tokens, and long and short documents in equal
parts, since attention within long ones costs more.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborlake.llm.storage import stored
from laborlake.llm.token_lengths import SPLIT_PATTERN
from laborlake.operators.joins import counted_broadcast

#: Sequences are told apart by how much of a full window's attention they need.
_LOADS = 16
_PIECES = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, tokens binary, "
    "sequence_id bigint, offset bigint, context int, load int, task int, place bigint"
)
#: A letter, a space and a letter: tokens end before the space.
_SAFE_CUT = regex.compile(r"\p{L} (?=\p{L})")


def _parts(text: str, size: int = 1 << 20) -> Iterator[str]:
    """Parts of a text whose tokens are those of the text, one after another."""
    begin = 0
    while len(text) - begin > size and (cut := _SAFE_CUT.search(text, begin + size)):
        yield text[begin : cut.start() + 1]
        begin = cut.start() + 1
    yield text[begin:]


class _Waiting:
    """Pieces (document, first token, tokens) that wait for a place, by length."""

    def __init__(self, longest: int):
        self._pieces = [[] for _ in range(longest)]
        self._lengths = 0  # bit n is set while a piece of n tokens waits
        self.tokens = self.count = 0

    @property
    def longest(self) -> int:
        return self._lengths.bit_length() - 1

    def add(self, document: tuple, start: int, ids: np.ndarray) -> None:
        self._pieces[len(ids)].append((document, start, ids))
        self._lengths |= 1 << len(ids)
        self.tokens += len(ids)
        self.count += 1

    def take(self, room: int) -> tuple:
        """The longest piece that fits, or else the beginning of the shortest."""
        fitting = self._lengths & ((2 << room) - 1)
        length = (fitting or self._lengths & -self._lengths).bit_length() - 1
        document, start, ids = self._pieces[length].pop()
        if not self._pieces[length]:
            self._lengths ^= 1 << length
        self.tokens -= length
        self.count -= 1
        if length > room:
            self.add(document, start + room, ids[room:])
        return document, start, ids[:room]


def _windows(waiting: _Waiting, contexts: Sequence[int]) -> Iterator[tuple[int, list]]:
    """Full windows, tier by tier; fewer tokens than the smallest context stay."""
    for context in contexts:
        least = context // 2 if context > contexts[-1] else 0
        while waiting.tokens >= context and waiting.longest > least:
            window, room = [], context
            while room:
                window.append(waiting.take(room))
                room -= len(window[-1][2])
            yield context, window


def _packer(vocabulary: bytes, special: Mapping[str, int], end_id: int, contexts: Sequence[int], pool: int):
    def sequences(batches, encoding) -> Iterator[tuple[int, list]]:
        longest, waiting = contexts[0], _Waiting(contexts[0])
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                parts = [np.array(encoding.encode(part, allowed_special="all"), np.uint32) for part in _parts(text.as_py() or "")]
                ids = np.concatenate([*parts, np.array([end_id], np.uint32)])
                document, whole = (doc_id, len(ids)), len(ids) - len(ids) % longest
                for start in range(0, whole, longest):
                    yield longest, [(document, start, ids[start : start + longest])]
                if whole < len(ids):
                    waiting.add(document, whole, ids[whole:].copy())
                if waiting.count >= pool:
                    yield from _windows(waiting, contexts)
        yield from _windows(waiting, contexts)
        if waiting.tokens:
            context = min(c for c in contexts if c >= waiting.tokens)
            yield context, [waiting.take(context) for _ in range(waiting.count)]

    def rows(batches):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=dict(special))
        task, places = TaskContext.get().partitionId(), {}
        for number, (context, window) in enumerate(sequences(batches, encoding)):
            load = min(_LOADS * sum(len(ids) ** 2 for _, _, ids in window) // context**2, _LOADS - 1)
            place = places[context, load] = places.get((context, load), -1) + 1
            offset = 0
            for (doc_id, doc_tokens), start, ids in window:
                yield doc_id, start, len(ids), doc_tokens, ids.tobytes(), (task << 40) + number, offset, context, load, task, place
                offset += len(ids)

    def pack(batches):
        schema = pa.schema(
            [(name, {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[kind]) for name, kind in map(str.split, _PIECES.split(", "))]
        )
        held = []
        for row in rows(batches):
            held.append(row)
            if len(held) == 2000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    return pack


def pack_documents(
    documents: DataFrame,
    vocabulary_file: str | None = None,
    special_tokens: Mapping[str, int] | None = None,
    end_id: int = 0,
    contexts: Sequence[int] = (1024, 512, 256, 128),
    step_tokens: int = 1 << 18,
    pool: int = 4096,
) -> DataFrame:
    """All tokens of ``documents`` (``doc_id``, ``text``) in full sequences.

    One row per piece of a document: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``doc_tokens`` (those of the document, with the
    ``end_id`` that closes it), ``tokens`` (ids as little-endian 32-bit
    integers), ``sequence_id``, ``offset`` (tokens before it in the sequence),
    ``context`` (the sequence's tokens) and ``step_group``. Steps are numbered
    from 0 for each context and have ``step_tokens`` tokens or a little less.

    Each token is in one piece. A NULL or empty text is its ``end_id`` alone, and
    repeated rows are packed each for itself. A sequence is shorter than its
    context only where a task ran out of documents. ``contexts`` are powers of
    two. ``pool`` documents wait to be combined in each task at a time.

    ``vocabulary_file`` has a base64 token and its rank on each line and defaults to
    ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``. ``special_tokens``
    gives strings that are one token wherever a text has them.
    """
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        vocabulary = file.read()
    contexts = sorted(contexts, reverse=True)
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    packed = stored(texts.mapInArrow(_packer(vocabulary, special_tokens or {}, end_id, contexts, pool), _PIECES), "packed")

    # number the sequences of each context, those of one load after another
    tasks = packed.where("offset = 0").groupBy("context", "load", "task").agg(F.count(F.lit(1)).alias("n"))
    loads = tasks.groupBy("context", "load").agg(F.sum("n").alias("n"))
    before = Window.orderBy("load").rowsBetween(Window.unboundedPreceding, -1)
    loads = loads.select(
        "context",
        "load",
        F.coalesce(F.sum("n").over(before.partitionBy("context")), F.lit(0)).alias("lighter"),
        F.ceil(F.sum("n").over(Window.partitionBy("context")) * F.col("context") / step_tokens).alias("steps"),
    )
    earlier = Window.partitionBy("context", "load").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    numbers = counted_broadcast(tasks.join(F.broadcast(loads), ["context", "load"]))
    step = (F.col("lighter") + F.col("earlier") + F.col("place")) % F.col("steps")
    return packed.join(numbers, ["context", "load", "task"]).select(
        "doc_id", "start", "length", "doc_tokens", "tokens", "sequence_id", "offset", "context", step.alias("step_group")
    )
