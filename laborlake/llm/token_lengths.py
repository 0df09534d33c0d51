"""Exact token counts for every context limit.

Documents are encoded once and counted by encoded length. Suffix sums over
that histogram answer, for any context limit: how many documents reach it,
how many tokens there are, how many survive truncation, and quantiles.
"""

from __future__ import annotations

import base64
import os

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How the vocabulary's authors split text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _encoded_lengths(vocabulary: bytes, pattern: str):
    def count(batches):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        encoding = tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            lengths = [len(encoding.encode_ordinary(text.as_py() or "")) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["tokens"])

    return count


def token_length_histogram(
    documents: DataFrame, vocabulary_file: str | None = None, pattern: str = SPLIT_PATTERN, block: int = 1024
) -> DataFrame:
    """One row per encoded length that occurs in ``documents`` (needs ``text``;
    NULL has length 0).

    * ``tokens``: the length; ``documents``: how many have it
    * ``documents_at_least``, ``tokens_at_least``: documents of this length or
      more, and the tokens in them
    * ``truncated_tokens``: all tokens that remain if every document is cut to
      this length
    * ``share_up_to``: share of documents of this length or less, so the first
      row where it reaches q is the q-quantile

    ``vocabulary_file`` has a base64 token and its rank on each line; it
    defaults to ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``. Strings
    of special tokens are ordinary text. Suffix sums run within blocks of
    ``block`` lengths and then over the blocks' totals.
    """
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        vocabulary = file.read()
    lengths = documents.select(F.col("text").cast("string").alias("text")).mapInArrow(_encoded_lengths(vocabulary, pattern), "tokens bigint")
    counts = lengths.groupBy("tokens").agg(F.count(F.lit(1)).alias("documents")).withColumn("block", F.floor(F.col("tokens") / block))

    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("block").agg(F.sum("documents").alias("d"), F.sum(F.col("documents") * F.col("tokens")).alias("t"))
    whole = blocks.agg(F.sum("d").alias("all_documents"), F.sum("t").alias("all_tokens"))
    blocks = blocks.select("block", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_d"), F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_t"))

    inside = Window.partitionBy("block").orderBy(F.desc("tokens"))
    at_least = F.sum("documents").over(inside) + F.col("later_d")
    tokens_at_least = F.sum(F.col("documents") * F.col("tokens")).over(inside) + F.col("later_t")
    return (
        counts.join(blocks, "block")
        .crossJoin(F.broadcast(whole))
        .select("tokens", "documents", at_least.alias("documents_at_least"), tokens_at_least.alias("tokens_at_least"), "all_documents", "all_tokens")
        .select(
            "tokens",
            "documents",
            "documents_at_least",
            "tokens_at_least",
            (F.col("all_tokens") - F.col("tokens_at_least") + F.col("documents_at_least") * F.col("tokens")).alias("truncated_tokens"),
            (1 - (F.col("documents_at_least") - F.col("documents")) / F.col("all_documents")).alias("share_up_to"),
        )
    )
