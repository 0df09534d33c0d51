"""Layout workbooks (.xlsx): every sheet's first two columns as rows.

Spark lists the workbooks with the ``binaryFile`` source and each task
parses the workbooks of its partition with the standard library (an .xlsx is
a zip of XML parts): sheet names come from the workbook part and its
relationships, cell text from shared strings or inline strings.  Row 1 of a
sheet is its header; a row whose first cell is empty gives no output.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
NS_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

WORKBOOK_ROWS = T.StructType(
    [
        T.StructField("arquivo", T.StringType()),
        T.StructField("aba", T.StringType()),
        T.StructField("linha", T.LongType()),
        T.StructField("codigo", T.StringType()),
        T.StructField("descricao", T.StringType()),
    ]
)

_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{NS_MAIN}t"))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return [_text(si) for si in root.findall(f"{NS_MAIN}si")]


def _sheets(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall(f"{NS_PKG_REL}Relationship")}
    out = []
    for s in wb.iter(f"{NS_MAIN}sheet"):
        target = targets[s.get(f"{NS_REL}id")]
        part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((s.get("name"), part))
    return out


def _cell_value(c, shared: list[str]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        is_el = c.find(f"{NS_MAIN}is")
        value = _text(is_el) if is_el is not None else ""
    else:
        v = c.find(f"{NS_MAIN}v")
        if v is None or v.text is None:
            return None
        value = shared[int(v.text)] if kind == "s" else v.text
        if kind is None and re.fullmatch(r"-?[0-9]+\.0", value):
            value = value[:-2]
    return value if value != "" else None


def parse_workbook(name: str, content: bytes) -> list[tuple]:
    """Rows (file, sheet, row number, column A text, column B text)."""
    rows = []
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = _shared_strings(zf)
        for sheet, part in _sheets(zf):
            root = ElementTree.fromstring(zf.read(part))
            for row in root.iter(f"{NS_MAIN}row"):
                r = int(row.get("r"))
                if r == 1:
                    continue
                cells = {}
                for c in row.findall(f"{NS_MAIN}c"):
                    m = _CELL_REF.match(c.get("r", ""))
                    if m and m.group(1) in ("A", "B"):
                        cells[m.group(1)] = _cell_value(c, shared)
                if cells.get("A") is None:
                    continue
                rows.append((name, sheet, r, cells.get("A"), cells.get("B")))
    return rows


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            out.extend(parse_workbook(posixpath.basename(path), bytes(content)))
        yield pd.DataFrame(out, columns=[f.name for f in WORKBOOK_ROWS.fields])


def scan_workbooks(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """Every sheet of every workbook under ``path`` as
    ``(arquivo, aba, linha, codigo, descricao)``."""
    from laborlake.operators.worker_code import ship_kernels

    ship_kernels()
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInPandas(_parse_batches, WORKBOOK_ROWS)
