"""Codebook jobs: layout-workbook rows -> codebook -> one JSON document, and
back.

The JSON document maps each sheet name to an object from code (text) to
label.  Each sheet's object is serialised in parallel; only the final
concatenation of one fragment per sheet happens in a single task, and the
number of sheets is fixed by the file layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CODEBOOK_JSON_TYPE = "map<string,map<string,string>>"


def codebook_document(codebook: DataFrame) -> DataFrame:
    """One row, one column ``documento``: the codebook as a JSON object of
    sheet -> {code: label}; a NULL label is written as JSON null."""
    per_sheet = codebook.groupBy("dominio").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("codigo", "rotulo")))).alias("codes")
    )
    return per_sheet.agg(
        F.to_json(F.map_from_entries(F.collect_list(F.struct("dominio", "codes")))).alias("documento")
    )


def write_codebook_json(codebook: DataFrame, path: str) -> DataFrame:
    """Write the codebook document as one UTF-8 text file under ``path`` (a
    new folder) and return it as a one-row DataFrame."""
    doc = codebook_document(codebook)
    doc.coalesce(1).write.text(path)
    return doc


def scan_codebook_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a (possibly multi-line, indented) JSON codebook document into
    rows ``(dominio, codigo, rotulo)``.  Only the first top-level object of
    each file counts; codes stay text exactly as keyed."""
    raw = spark.read.text(path, wholetext=True)
    parsed = raw.select(F.from_json(F.col("value"), CODEBOOK_JSON_TYPE).alias("doc"))
    sheets = parsed.select(F.explode("doc").alias("dominio", "codes"))
    return sheets.select("dominio", F.explode("codes").alias("codigo", "rotulo"))
