"""Streaming jobs and batch merges: restarts lose and repeat nothing, a
repeated batch changes nothing, late rows revise their own month."""

import datetime
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from laborlake.operators.codebook import Codebook, build_codebook
from laborlake.plans.star import build_fact
from laborlake.streaming import fact_stream, upserts

D = datetime.date
COLUMNS = ["competenciamov", "regiao", "uf", "municipio", "secao", "subclasse", "saldomovimentacao", "cbo2002ocupacao", "categoria",
           "graudeinstrucao", "idade", "horascontratuais", "racacor", "sexo", "tipoempregador", "tipoestabelecimento", "tipomovimentacao",
           "tipodedeficiencia", "indtrabintermitente", "indtrabparcial", "salario", "tamestabjan", "indicadoraprendiz",
           "origemdainformacao", "competenciadec", "indicadordeforadoprazo", "unidadesalariocodigo", "valorsalariofixo",
           "partition_0", "partition_1"]
TEXT = {"secao", "horascontratuais", "salario", "valorsalariofixo", "partition_0", "partition_1"}
SCHEMA = ", ".join(f"{c} {'string' if c in TEXT else 'bigint'}" for c in COLUMNS)


def movement(mov, dec, sign, uf=35, mun=355030, regiao=3):
    # made-up movement row
    values = {c: 1 for c in COLUMNS}
    values.update(
        competenciamov=mov, competenciadec=dec, saldomovimentacao=sign, uf=uf, municipio=mun, regiao=regiao, secao="C",
        horascontratuais="44,00", salario="1500,50", valorsalariofixo="1500,50", partition_0=str(dec)[:4], partition_1=str(dec),
    )
    return tuple(values[c] for c in COLUMNS)


ROWS = [
    movement(202001, 202001, 1), movement(202001, 202001, -1), movement(202001, 202001, 1),
    movement(202002, 202002, 1, uf=33, mun=330455), movement(202001, 202003, -1), movement(202013, 202003, 1),
    movement(202002, 202003, None, uf=33, mun=330455, regiao=1),
]


def codebook(spark):
    # made-up code list
    rows = [("l.xlsx", d, 2, "1", "um") for d in ["categoria", "graudeinstrucao", "racacor", "sexo", "tipoempregador", "tipoestabelecimento",
            "tipomovimentacao", "tipodedeficiencia", "indtrabintermitente", "indtrabparcial", "indicadoraprendiz", "origemdainformacao",
            "indicadordeforadoprazo", "unidadesalariocodigo", "cbo2002ocupacao", "secao", "subclasse"]]
    rows += [("l.xlsx", "municipio", 2, "355030", "Capital"), ("l.xlsx", "uf", 2, "35", "SP"), ("l.xlsx", "uf", 3, "33", "RJ"),
             ("l.xlsx", "regiao", 2, "3", "Sudeste"), ("l.xlsx", "regiao", 3, "1", "Norte")]
    return Codebook(build_codebook(spark.createDataFrame(rows, "arquivo string, aba string, linha bigint, codigo string, descricao string")))


def drop_files(df, folder, months):
    for m in months:
        pdf = df.where(F.col("partition_1") == m).toPandas()
        table = pa.Table.from_pandas(pdf, schema=pa.schema([(f.name, pa.string() if f.name in TEXT else pa.int64()) for f in df.schema.fields]), preserve_index=False)
        pq.write_table(table, os.path.join(folder, f"mov_{m}.parquet"))


def test_stream_fact_build_survives_restart(spark):
    bronze = spark.createDataFrame(ROWS, SCHEMA)
    cb = codebook(spark)
    watched, out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp(), tempfile.mkdtemp()
    drop_files(bronze, watched, ["202001"])
    fact_stream.stream_fact_build(spark, watched, bronze.schema, cb, out, ckpt)
    drop_files(bronze, watched, ["202002", "202003"])
    fact_stream.stream_fact_build(spark, watched, bronze.schema, cb, out, ckpt)
    fact_stream.stream_fact_build(spark, watched, bronze.schema, cb, out, ckpt)
    got = spark.read.parquet(out).select(F.col("ano").cast("string"), F.col("mes").cast("string"), "admissoes", "localizacao_id", "sexo")
    want = build_fact(bronze, cb).select("ano", "mes", "admissoes", "localizacao_id", "sexo")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_stream_monthly_balance_revises_late_months(spark):
    bronze = spark.createDataFrame(ROWS, SCHEMA)
    watched, store_root, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp(), tempfile.mkdtemp()
    drop_files(bronze, watched, ["202001", "202002"])
    fact_stream.stream_monthly_balance(spark, watched, bronze.schema, store_root, ckpt, files_per_batch=1)
    first = {r["data_movimentacao"]: r["saldo"] for r in fact_stream.streamed_balance(spark, store_root).collect()}
    assert first == {D(2020, 1, 1): 1, D(2020, 2, 1): 1}
    drop_files(bronze, watched, ["202003"])
    table = fact_stream.stream_monthly_balance(spark, watched, bronze.schema, store_root, ckpt, files_per_batch=1)
    got = {r["data_movimentacao"]: (r["saldo"], r["movimentacoes"]) for r in table.collect()}
    assert got == {D(2020, 1, 1): (0, 4), D(2020, 2, 1): (0, 2), None: (1, 1)}


def _files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_a_repeated_or_corrected_month_replaces_only_itself(spark, tmp_path):
    bronze, out = spark.createDataFrame(ROWS, SCHEMA), str(tmp_path / "sums")
    # batches come one by one, the last first
    for month in ("202003", "202001", "202002"):
        upserts.merge_batches(upserts.state_increments(bronze.where(F.col("partition_1") == month)), out)

    def balance():
        rows = upserts.state_balance(spark, out).collect()
        return {(r["uf"], r["data_movimentacao"]): (r["admissoes"], r["desligamentos"], r["saldo"], r["ultima_declaracao"]) for r in rows}

    want = {(35, D(2020, 1, 1)): (2, 2, 0, "202003"), (33, D(2020, 2, 1)): (1, 1, 0, "202003")}
    assert balance() == want
    before = _files(out)
    again = bronze.where("partition_1 = '202001'")
    upserts.merge_batches(upserts.state_increments(again), out)
    assert balance() == want
    others = {f: t for f, t in before.items() if "202001" not in f}
    assert len(others) == len(before) - 1 and others.items() <= _files(out).items()
    upserts.merge_batches(upserts.state_increments(again.where("saldomovimentacao = 1")), out)
    assert balance()[35, D(2020, 1, 1)] == (2, 1, 1, "202003")


def test_location_is_replaced_only_by_a_smaller_pair(spark, tmp_path):
    bronze, cb = spark.createDataFrame(ROWS, SCHEMA), codebook(spark)
    for month in ("202001", "202002", "202003", "202002"):
        upserts.merge_batches(upserts.location_candidates(bronze.where(F.col("partition_1") == month)), str(tmp_path / "pairs"))
    got = {r["localizacao_id"]: (r["uf"], r["regiao"]) for r in upserts.location_dimension(spark, str(tmp_path / "pairs"), cb).collect()}
    assert got == {355030: ("SP", "Sudeste"), 330455: ("RJ", "Norte")}
