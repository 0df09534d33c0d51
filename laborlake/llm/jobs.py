"""Each corpus operator with its production settings, applied to the tables of
one folder (``documents``, ``benchmark``, ``labels``: one ``<name>.parquet``
each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.llm.decontamination import contained_items
from laborlake.llm.language_id import fit_language_model, identify_languages
from laborlake.llm.near_duplicates import near_duplicates
from laborlake.llm.packing import pack_documents
from laborlake.llm.quality import fit_quality, score_quality
from laborlake.llm.repeated_passages import repeated_passages
from laborlake.llm.source_mixing import mix_sources
from laborlake.llm.token_lengths import token_length_histogram
from laborlake.llm.toxicity import fit_toxicity, score_toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by four-word shingle sets of similarity 0.8."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_language_model(documents.where(~held_out))
    texts = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    return identify_languages(texts, model).select("doc_id", "held_out", "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(documents, _table(spark, data_dir, "labels").where(~held_out))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of encoded document lengths with totals for every context limit."""
    return token_length_histogram(_table(spark, data_dir, "documents"))


def passages_repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents repeat from documents of smaller id."""
    return repeated_passages(_table(spark, data_dir, "documents"))


def sources_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in an order that mixes their sources by tempered weights."""
    return mix_sources(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return contained_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality(documents, _table(spark, data_dir, "labels").where(~held_out))
    return score_quality(documents, model).withColumn("held_out", F.coalesce(held_out, F.lit(False)))


def documents_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of every document lie in full training sequences of up
    to 1,024 tokens, with a checksum of each piece."""
    packed = pack_documents(_table(spark, data_dir, "documents"), special_tokens={"<|endoftext|>": 50256})
    return packed.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
