"""Codebook building, decoding, JSON round trip and workbook scanning."""

import io
import json
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from laborlake.operators.codebook import Codebook, build_codebook, codebook_coverage, decode_replace, lookup_labels
from laborlake.plans.codebook_jobs import scan_codebook_json, write_codebook_json
from laborlake.sources.workbooks import scan_workbooks

LAYOUT = "arquivo string, aba string, linha bigint, codigo string, descricao string"


def layout_rows(spark):
    # made-up workbook rows: a base file and a later revision
    return spark.createDataFrame(
        [
            ("base.xlsx", "uf", 2, "35", "Antigo"),
            ("revisao.xlsx", "uf", 2, "35", "São Paulo"),
            ("base.xlsx", "uf", 3, "33", "Rio"),
            ("revisao.xlsx", "uf", 3, "33", None),
            ("base.xlsx", "sexo", 2, "1", "Homem"),
            ("base.xlsx", "sexo", 3, "01", "Homem (zero)"),
            ("base.xlsx", "sexo", 4, "1", "Homem repetido"),
            ("base.xlsx", "notas", 2, "x", "nota"),
        ],
        LAYOUT,
    )


def test_later_row_wins_even_when_null(spark):
    cb = {(r["dominio"], r["codigo"]): r["rotulo"] for r in build_codebook(layout_rows(spark)).collect()}
    assert cb[("uf", "35")] == "Sao Paulo"
    assert cb[("uf", "33")] is None
    assert cb[("sexo", "1")] == "Homem repetido"
    assert cb[("sexo", "01")] == "Homem (zero)"
    assert ("notas", "x") in cb
    assert len(cb) == 5


def test_decode_keeps_every_row_and_matches_text(spark):
    cb = Codebook(build_codebook(layout_rows(spark)))
    df = spark.createDataFrame([(1, 35), (2, 99), (3, None), (4, 35)], "id int, uf bigint")
    out = decode_replace(df, cb, {"uf": "uf_label"}).orderBy("id").collect()
    assert [r["uf_label"] for r in out] == ["Sao Paulo", None, None, "Sao Paulo"]
    sexo = spark.createDataFrame([(1,)], "sexo bigint")
    assert decode_replace(sexo, cb, {"sexo": "s"}).first()["s"] == "Homem repetido"


def test_large_domains_use_a_join_and_give_the_same_labels(spark):
    cb = Codebook(build_codebook(layout_rows(spark)), max_inline_entries=0)
    df = spark.createDataFrame([(1, 35), (2, 99), (3, None)], "id int, uf bigint")
    out = lookup_labels(df, cb, {"l": ("uf", F.col("uf"))}).orderBy("id").collect()
    assert [r["l"] for r in out] == ["Sao Paulo", None, None]


def test_missing_sheet_fails_before_work(spark):
    cb = Codebook(build_codebook(layout_rows(spark)))
    df = spark.createDataFrame([(1,)], "regiao bigint")
    with pytest.raises(ValueError):
        decode_replace(df, cb, {"regiao": "r"})


def test_coverage_reports_unknown_and_null_labels(spark):
    cb = Codebook(build_codebook(layout_rows(spark)))
    df = spark.createDataFrame([(35, 1), (33, 1), (99, 2), (99, None), (None, 1)], "uf bigint, sexo bigint")
    got = {(r["dominio"], r["valor"]): (r["linhas"], r["rotulo_nulo"]) for r in codebook_coverage(df, cb, ["uf", "sexo"]).collect()}
    assert got == {("uf", "33"): (1, True), ("uf", "99"): (2, False), ("sexo", "2"): (1, False)}


def test_json_round_trip(spark):
    cb = build_codebook(layout_rows(spark))
    folder = tempfile.mkdtemp()
    doc = write_codebook_json(cb, os.path.join(folder, "json")).first()["documento"]
    parsed = json.loads(doc)
    assert parsed["uf"]["33"] is None and parsed["sexo"]["01"] == "Homem (zero)"
    back = scan_codebook_json(spark, os.path.join(folder, "json"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, cb.collect()), key=str)


def test_json_indented_and_only_first_object(spark):
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "c.json"), "w", encoding="utf-8") as fh:
        fh.write(json.dumps({"a": {"01": "x", "1": None}}, indent=2) + "\n{\"b\": {\"2\": \"y\"}}\n")
    got = sorted(map(tuple, scan_codebook_json(spark, folder).collect()), key=str)
    assert got == sorted([("a", "01", "x"), ("a", "1", None)], key=str)


def _xlsx(sheets):
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        refs = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>{refs}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="{rel}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(sheets))
        )
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        shared = ["codigo", "descricao", "São", "01"]
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        for i, rows in enumerate(sheets.values()):
            zf.writestr(f"xl/worksheets/sheet{i + 1}.xml", f'<worksheet xmlns="{main}"><sheetData>{rows}</sheetData></worksheet>')
    return buf.getvalue()


def test_scan_workbooks_reads_shared_inline_and_numeric_cells(spark):
    folder = tempfile.mkdtemp()
    rows = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
        '<row r="2"><c r="A2"><v>35</v></c><c r="B2" t="s"><v>2</v></c></row>'
        '<row r="3"><c r="A3" t="s"><v>3</v></c><c r="B3" t="inlineStr"><is><t> dois </t></is></c></row>'
        '<row r="5"><c r="A5" t="inlineStr"><is><t>7</t></is></c></row>'
        '<row r="6"><c r="B6" t="inlineStr"><is><t>sem codigo</t></is></c></row>'
    )
    with open(os.path.join(folder, "layout.xlsx"), "wb") as fh:
        fh.write(_xlsx({"uf": rows}))
    got = sorted(map(tuple, scan_workbooks(spark, folder).collect()))
    assert got == [
        ("layout.xlsx", "uf", 2, "35", "São"),
        ("layout.xlsx", "uf", 3, "01", " dois "),
        ("layout.xlsx", "uf", 5, "7", None),
    ]


def test_codebook_document_parses_back_to_the_codebook(spark, sf0001):
    from laborlake import jobs

    cb = jobs.codebook(spark, sf0001).df
    doc = json.loads(jobs.write_codebook_json(spark, sf0001).first()["documento"])
    parsed = sorted((d, c, v) for d, codes in doc.items() for c, v in codes.items())
    assert parsed == sorted(map(tuple, cb.collect()), key=lambda t: (t[0], t[1]))
