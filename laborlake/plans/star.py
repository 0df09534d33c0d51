"""Star schema over new-layout movements: one fact and two dimensions.

* fact: one row per bronze row (repeats stay; identical movements may be
  genuine), salary and hours parsed from decimal-comma text, hire and
  separation flags, the movement month as a date and as ``ano``/``mes`` text,
  14 coded attributes replaced by their labels.
* location dimension: one row per municipality code with the labels of the
  smallest (uf, regiao) pair any of its rows carries.
* occupation dimension: one row per occupation code with the labels of the
  smallest (secao, subclasse) pair.  An occupation spans many industries, so
  its section is only the survivor's; totals by the section each movement
  records come from bronze instead.

Everything is built from built-in expressions and broadcast lookups: no
Python runs per row, bronze is scanned once per output and only the columns
each output needs are read.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.functions.parsing import month_text, parse_decimal_comma, parse_decimal_comma_int, parse_year_month, year_text
from laborlake.functions.rules import hire_flag
from laborlake.operators.codebook import Codebook, as_codebook, lookup_labels
from laborlake.operators.survivors import dedup_by_key

# Coded columns of the new layout decoded into the fact, with their output
# names (the order is the fact's column order below).
FACT_DECODED = {
    "categoria": "categoria",
    "graudeinstrucao": "graudeinstrucao",
    "racacor": "racacor",
    "sexo": "sexo",
    "tipoempregador": "tipo_empregador",
    "tipoestabelecimento": "tipo_estabelecimento",
    "tipomovimentacao": "tipo_movimentacao",
    "tipodedeficiencia": "tipo_de_deficiencia",
    "indtrabintermitente": "ind_trab_intermitente",
    "indtrabparcial": "ind_trab_parcial",
    "indicadoraprendiz": "ind_aprendiz",
    "origemdainformacao": "origem_da_informacao",
    "indicadordeforadoprazo": "ind_de_fora_doprazo",
    "unidadesalariocodigo": "unidade_salario",
}

FACT_COLUMNS = [
    "localizacao_id", "ocupacao_id", "categoria", "graudeinstrucao", "idade", "horascontratuais", "racacor",
    "sexo", "tipo_empregador", "tipo_estabelecimento", "tipo_movimentacao", "tipo_de_deficiencia",
    "ind_trab_intermitente", "ind_trab_parcial", "salario", "ind_aprendiz", "origem_da_informacao",
    "ind_de_fora_doprazo", "unidade_salario", "admissoes", "desligamentos", "data_movimentacao", "ano", "mes",
]

LOCATION_DOMAINS = ["municipio", "uf", "regiao"]
OCCUPATION_DOMAINS = ["cbo2002ocupacao", "secao", "subclasse"]
FACT_PARTITIONS = ["ano", "mes"]
LOCATION_PARTITIONS = ["regiao", "uf"]
OCCUPATION_PARTITIONS = ["secao"]


def fact_measures(bronze: DataFrame) -> DataFrame:
    """The fact's columns that need no codebook: keys, parsed salary and
    hours, flags and month, plus the raw coded columns still to decode.

    Reports that only count movements start from here, so they never pay for
    the label lookups."""
    date = parse_year_month("competenciamov")
    hire = hire_flag("saldomovimentacao")
    return bronze.select(
        F.col("municipio").cast("bigint").alias("localizacao_id"),
        F.col("cbo2002ocupacao").cast("bigint").alias("ocupacao_id"),
        F.col("idade").cast("bigint").alias("idade"),
        parse_decimal_comma_int("horascontratuais").alias("horascontratuais"),
        parse_decimal_comma("salario").alias("salario"),
        hire.alias("admissoes"),
        (F.lit(1) - hire).cast("int").alias("desligamentos"),
        date.alias("data_movimentacao"),
        *[F.col(c) for c in FACT_DECODED],
    ).withColumns({"ano": year_text("data_movimentacao"), "mes": month_text("data_movimentacao")})


def build_fact(bronze: DataFrame, codebook: DataFrame | Codebook) -> DataFrame:
    """New-layout bronze -> fact rows (see module docstring)."""
    cb = as_codebook(codebook)
    prepared = fact_measures(bronze)
    lookups = {f"__lab_{src}": (src, F.col(src)) for src in FACT_DECODED}
    decoded = lookup_labels(prepared, cb, lookups)
    label_of = {dst: f"__lab_{src}" for src, dst in FACT_DECODED.items()}
    cols = [F.col(label_of[name]).alias(name) if name in label_of else F.col(name) for name in FACT_COLUMNS]
    return decoded.select(*cols)


def build_dim_location(bronze: DataFrame, codebook: DataFrame | Codebook) -> DataFrame:
    """One row per ``municipio``: ``localizacao_id`` plus municipality,
    state and region labels of the smallest (uf, regiao) pair."""
    cb = as_codebook(codebook)
    survivors = dedup_by_key(bronze.select("municipio", "uf", "regiao"), "municipio", ["uf", "regiao"])
    labelled = lookup_labels(
        survivors,
        cb,
        {"l_municipio": ("municipio", F.col("municipio")), "l_uf": ("uf", F.col("uf")), "l_regiao": ("regiao", F.col("regiao"))},
    )
    return labelled.select(
        F.col("municipio").cast("bigint").alias("localizacao_id"),
        F.col("l_municipio").alias("municipio"),
        F.col("l_uf").alias("uf"),
        F.col("l_regiao").alias("regiao"),
    )


def build_dim_occupation(bronze: DataFrame, codebook: DataFrame | Codebook) -> DataFrame:
    """One row per ``cbo2002ocupacao``: ``ocupacao_id`` plus occupation,
    section and subclass labels of the smallest (secao, subclasse) pair."""
    cb = as_codebook(codebook)
    survivors = dedup_by_key(
        bronze.select("cbo2002ocupacao", "secao", "subclasse"), "cbo2002ocupacao", ["secao", "subclasse"]
    )
    labelled = lookup_labels(
        survivors,
        cb,
        {
            "l_ocupacao": ("cbo2002ocupacao", F.col("cbo2002ocupacao")),
            "l_secao": ("secao", F.col("secao")),
            "l_subclasse": ("subclasse", F.col("subclasse")),
        },
    )
    return labelled.select(
        F.col("cbo2002ocupacao").cast("bigint").alias("ocupacao_id"),
        F.col("l_ocupacao").alias("ocupacao"),
        F.col("l_secao").alias("secao"),
        F.col("l_subclasse").alias("subclasse"),
    )


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], mode: str = "overwrite", only_written: bool = False) -> None:
    """Write Parquet partitioned by ``partition_by``.

    A ``rebalance`` hint on the partition columns lets AQE size the write
    tasks, so a hot partition value is split across tasks and small values
    do not each leave a scatter of tiny files.  ``overwrite`` replaces the
    whole table, or with ``only_written`` the partitions that ``df`` has rows of.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode(mode)
        .partitionBy(*partition_by)
        .option("compression", "snappy")
        .option("partitionOverwriteMode", "dynamic" if only_written else "static")
        .parquet(path)
    )


def star_tables(bronze: DataFrame, codebook: DataFrame | Codebook) -> dict[str, tuple[DataFrame, list[str]]]:
    """The three star tables with their partition columns, by table name."""
    cb = as_codebook(codebook)
    cb.require(list(FACT_DECODED) + LOCATION_DOMAINS + OCCUPATION_DOMAINS)
    return {
        "tabela_fato": (build_fact(bronze, cb), FACT_PARTITIONS),
        "tabela_dim_localizacao": (build_dim_location(bronze, cb), LOCATION_PARTITIONS),
        "tabela_dim_ocupacao": (build_dim_occupation(bronze, cb), OCCUPATION_PARTITIONS),
    }


def star_schema_build(spark: SparkSession, bronze: DataFrame, codebook: DataFrame | Codebook, out_root: str) -> DataFrame:
    """Write the fact and both dimensions under ``out_root/<table>``, each
    replacing the whole earlier table, and report per table its rows and its
    distinct partition-value combinations (NULL counting as a value).

    The codebook is checked for every sheet the build needs before anything
    is written.  The report reads the written tables back (partition columns
    typed as text), so it describes what is on storage.
    """
    tables = star_tables(bronze, codebook)
    # the three writes are independent Spark jobs; submitting them together
    # lets the small dimension jobs use the slots the fact job leaves idle
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = [pool.submit(write_partitioned, df, f"{out_root}/{name}", parts) for name, (df, parts) in tables.items()]
        for f in futures:
            f.result()
    reports = []
    for name, (_, parts) in tables.items():
        back = read_star_table(spark, f"{out_root}/{name}", parts)
        reports.append(
            back.agg(
                F.count(F.lit(1)).alias("linhas"),
                F.count_distinct(F.struct(*[F.col(p) for p in parts])).alias("particoes"),
            ).select(F.lit(name).alias("tabela"), F.col("linhas").cast("bigint"), F.col("particoes").cast("bigint"))
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def star_schema_from_paths(spark: SparkSession, bronze_path: str, codebook_json_path: str, out_root: str) -> DataFrame:
    """Entry point by paths: new-layout bronze Parquet, the codebook JSON
    document and the output root of the three tables."""
    from laborlake.plans.codebook_jobs import scan_codebook_json

    bronze = spark.read.parquet(bronze_path)
    codebook = scan_codebook_json(spark, codebook_json_path)
    return star_schema_build(spark, bronze, codebook, out_root)


def read_star_table(spark: SparkSession, path: str, partition_by: list[str]) -> DataFrame:
    """Read a written star table with its partition columns as text.

    Partition discovery would otherwise infer ``ano``/``mes`` as integers.
    """
    return (
        spark.read.option("basePath", path)
        .option("recursiveFileLookup", "false")
        .schema(_star_schema(spark, path, partition_by))
        .parquet(path)
    )


def _star_schema(spark: SparkSession, path: str, partition_by: list[str]):
    from pyspark.sql.types import StringType, StructField, StructType

    prev = spark.conf.get("spark.sql.sources.partitionColumnTypeInference.enabled")
    spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    try:
        inferred = spark.read.parquet(path).schema
    finally:
        spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", prev)
    data = [f for f in inferred.fields if f.name not in partition_by]
    return StructType(data + [StructField(p, StringType(), True) for p in partition_by])
