"""Analytical reports over movements, the fact table and the star schema.

Each function takes DataFrames and returns a DataFrame; nothing is collected.
Grouping keys are either codes from a bounded universe (states,
municipalities, occupations, months) or are reduced map-side first, so no
report sends a hot key's raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborlake.functions.parsing import decimal_comma_text, parse_decimal_comma, parse_year_month
from laborlake.functions.rules import hire_flag
from laborlake.operators.aggregate import flow_totals, movement_rows
from laborlake.operators.codebook import Codebook, as_codebook, code_text, literal_map, lookup_labels
from laborlake.operators.joins import counted_broadcast
from laborlake.plans.star import FACT_DECODED

DATE = "data_movimentacao"


def monthly_flows(fact: DataFrame) -> DataFrame:
    """National hires, separations, balance and rows per non-NULL month."""
    out = flow_totals(fact.where(F.col(DATE).isNotNull()), [DATE])
    return out.select(DATE, "admissoes", "desligamentos", "saldo", "movimentacoes").orderBy(DATE)


def balance_by_state(bronze: DataFrame) -> DataFrame:
    """Per state code (as stored) and month: flows plus ``pos``, the month's
    0-based rank within its state.  The window runs over the aggregated
    state-month rows, so each state's partition holds at most one row per
    month."""
    rows = movement_rows(bronze, "uf").where(F.col(DATE).isNotNull() & F.col("uf").isNotNull())
    agg = flow_totals(rows, ["uf", DATE], count_rows=False)
    w = Window.partitionBy("uf").orderBy(DATE)
    return agg.select(
        "uf", DATE, (F.row_number().over(w) - 1).cast("int").alias("pos"), "admissoes", "desligamentos", "saldo"
    )


def balance_by_municipality(bronze: DataFrame) -> DataFrame:
    """Per municipality code and month (NULL municipality its own group)."""
    rows = movement_rows(bronze, "municipio").where(F.col(DATE).isNotNull())
    return flow_totals(rows, ["municipio", DATE])


def balance_by_occupation(fact: DataFrame) -> DataFrame:
    """Per occupation id and month of the fact (NULL id its own group)."""
    return flow_totals(fact.where(F.col(DATE).isNotNull()), ["ocupacao_id", DATE], count_rows=False)


def balance_by_section(bronze: DataFrame) -> DataFrame:
    """Per industry section recorded on the movement itself, and month."""
    rows = movement_rows(bronze, "secao").where(F.col(DATE).isNotNull())
    return flow_totals(rows, ["secao", DATE], count_rows=False)


def _declared_rows(bronze: DataFrame, *keep) -> DataFrame:
    hire = hire_flag("saldomovimentacao")
    return bronze.select(
        *keep,
        parse_year_month("competenciamov").alias("m"),
        parse_year_month("competenciadec").alias("v"),
        hire.alias("h"),
    ).where(F.col("m").isNotNull() & F.col("v").isNotNull())


def balance_vintages(bronze: DataFrame) -> DataFrame:
    """How each month's balance grew as declarations arrived.

    Rows are first reduced to (movement month, effective declaration month)
    counts - a row declared before its own month counts from that month - so
    everything after the first aggregate works on at most months^2 rows.
    Each reduced row then contributes to every vintage from its movement
    month to the latest declaration month (a fan-out bounded by the number
    of months), and one more aggregate sums the contributions: a single scan
    of the movements, no join."""
    rows = _declared_rows(bronze)
    per = rows.groupBy("m", F.greatest("m", "v").alias("w")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(2 * F.col("h") - 1).alias("s"),
        F.max("v").alias("max_v"),
    )
    latest = F.max("max_v").over(Window.partitionBy())
    spread = per.withColumn("V", latest).where(F.col("m") <= F.col("V")).select(
        "m", "w", "n", "s", F.explode(F.sequence("m", "V", F.expr("INTERVAL 1 MONTH"))).alias("vintage")
    )
    counted = F.col("w") <= F.col("vintage")
    return spread.groupBy("m", "vintage").agg(
        F.sum(F.when(counted, F.col("n")).otherwise(0)).cast("bigint").alias("linhas"),
        F.sum(F.when(counted, F.col("s")).otherwise(0)).cast("bigint").alias("saldo"),
    ).select(F.col("m").alias(DATE), F.col("vintage").alias("competencia_declaracao"), "linhas", "saldo")


def _month_index(c):
    return F.year(c) * 12 + F.month(c)


def late_filing_profile(bronze: DataFrame) -> DataFrame:
    """Per declaration month and delay in months: rows, rows flagged as late
    and the balance they carry."""
    rows = _declared_rows(bronze, "indicadordeforadoprazo")
    return rows.groupBy(
        F.col("v").alias("competencia_declaracao"),
        (_month_index(F.col("v")) - _month_index(F.col("m"))).cast("int").alias("atraso"),
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("linhas"),
        F.sum(F.when(F.col("indicadordeforadoprazo") == 1, 1).otherwise(0)).cast("bigint").alias("marcadas"),
        F.sum(2 * F.col("h") - 1).cast("bigint").alias("saldo"),
    )


def decoded_label_monthly_counts(measures: DataFrame, codebook: DataFrame | Codebook) -> DataFrame:
    """Dashboard slices: for each of the 14 decoded attributes, flows per
    (month, label).  Movements are counted by raw code first, combined
    map-side; only those few thousand counts are labelled, and then summed
    again, since codes may share a label."""
    cb = as_codebook(codebook)
    cb.require(FACT_DECODED)
    codes = [F.struct(F.lit(a).alias("dominio"), code_text(a).alias("codigo")) for a in FACT_DECODED]
    stacked = measures.select(DATE, "admissoes", "desligamentos", F.explode(F.array(*codes)).alias("p"))
    coded = flow_totals(stacked.select(DATE, "admissoes", "desligamentos", "p.*"), ["dominio", DATE, "codigo"], count_rows=False)
    labelled = coded.join(cb.all_domains(), ["dominio", "codigo"], "left").withColumn("atributo", literal_map(FACT_DECODED)[F.col("dominio")])
    return flow_totals(labelled.select("atributo", DATE, "rotulo", "admissoes", "desligamentos"), ["atributo", DATE, "rotulo"], count_rows=False)


def salary_by_occupation_year(fact: DataFrame) -> DataFrame:
    """Hiring salary count, mean, min and max per occupation and year."""
    hires = fact.where((F.col("admissoes") == 1) & F.col("salario").isNotNull())
    return hires.groupBy("ocupacao_id", "ano").agg(
        F.count(F.lit(1)).cast("bigint").alias("contratacoes"),
        F.avg("salario").alias("salario_medio"),
        F.min("salario").alias("salario_min"),
        F.max("salario").alias("salario_max"),
    )


def salary_by_sex_year(fact: DataFrame) -> DataFrame:
    """Hires, mean hiring salary and mean contract hours per year and sex label."""
    hires = fact.where((F.col("admissoes") == 1) & F.col("salario").isNotNull())
    return hires.groupBy("ano", "sexo").agg(
        F.count(F.lit(1)).cast("bigint").alias("contratacoes"),
        F.avg("salario").alias("salario_medio"),
        F.avg("horascontratuais").alias("horas_medias"),
    )


def _state_year_hires(bronze: DataFrame, *keep) -> DataFrame:
    date = parse_year_month("competenciamov")
    return bronze.where(F.col("saldomovimentacao") == 1).select(
        "uf", F.year(date).alias("ano"), *keep
    ).where(F.col("uf").isNotNull() & F.col("ano").isNotNull())


def salary_quantiles_by_state(bronze: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of hiring salary per state and
    year.  ``percentile_approx`` keeps a bounded summary per group (rank
    error at most n/accuracy), merged map-side; the values returned are
    salaries that occur in the data."""
    rows = _state_year_hires(bronze, parse_decimal_comma("salario").alias("salario")).where(F.col("salario").isNotNull())
    q = F.percentile_approx("salario", [0.5, 0.9], accuracy)
    return rows.groupBy("uf", "ano").agg(F.count(F.lit(1)).cast("bigint").alias("contratacoes"), q.alias("q")).select(
        "uf", F.col("ano").cast("int"), "contratacoes", F.col("q")[0].alias("mediana_aprox"), F.col("q")[1].alias("p90_aprox")
    )


def distinct_occupations_by_state(bronze: DataFrame) -> DataFrame:
    """Hires and distinct hiring occupations per state and year.

    Counted in two aggregation levels: (state, year, occupation) first, then
    per (state, year).  The first level is bounded by the code universe and
    combined map-side, so the count is exact at no more cost than a sketch.
    """
    rows = _state_year_hires(bronze, "cbo2002ocupacao").where(F.col("cbo2002ocupacao").isNotNull())
    per_occ = rows.groupBy("uf", "ano", "cbo2002ocupacao").agg(F.count(F.lit(1)).alias("n"))
    return per_occ.groupBy("uf", "ano").agg(
        F.sum("n").cast("bigint").alias("contratacoes"), F.count(F.lit(1)).cast("bigint").alias("ocupacoes_aprox")
    ).select("uf", F.col("ano").cast("int"), "contratacoes", "ocupacoes_aprox")


def top_municipalities_by_balance(bronze: DataFrame, codebook: DataFrame | Codebook, k: int = 10) -> DataFrame:
    """The ``k`` municipalities with the largest yearly balance, per year,
    with their names.  Ranking runs on yearly totals (one row per year and
    municipality), and Spark applies the rank limit per task before the
    window's shuffle."""
    rows = movement_rows(bronze, "municipio").where(F.col(DATE).isNotNull() & F.col("municipio").isNotNull())
    yearly = flow_totals(rows.withColumn("ano", F.year(DATE)), ["ano", "municipio"], count_rows=False)
    w = Window.partitionBy("ano").orderBy(F.col("saldo").desc(), F.col("municipio").asc())
    top = yearly.withColumn("posicao", F.row_number().over(w)).where(F.col("posicao") <= k)
    named = lookup_labels(top, as_codebook(codebook), {"municipio_nome": ("municipio", F.col("municipio"))})
    return named.select(
        F.col("ano").cast("int"), F.col("posicao").cast("int"), "municipio", "municipio_nome", "saldo", "admissoes", "desligamentos"
    )


def repeated_movement_rows(bronze: DataFrame) -> DataFrame:
    """Exact repeated rows per landing month, reported, never removed.

    Rows are grouped on two independent 64-bit hashes of all columns plus a
    mask of which columns are NULL (a hash skips NULLs, the mask tells
    (NULL, 5) from (5, NULL)).  The shuffle then carries four numbers per
    row instead of the whole row; the chance that two different rows share
    all three keys is about n^2 / 2^129.
    """
    cols = list(bronze.columns)
    flags = [F.col(c).isNull() for c in cols]
    if len(cols) <= 62:
        mask = F.lit(0).cast("bigint")
        for i, f in enumerate(flags):
            mask = mask + F.when(f, F.lit(1 << i).cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    else:
        mask = F.concat_ws("", *[F.when(f, "1").otherwise("0") for f in flags])
    keyed = bronze.select(
        "partition_1",
        F.xxhash64(*cols).alias("h1"),
        F.xxhash64(F.lit("laborlake"), *reversed(cols)).alias("h2"),
        mask.alias("nulls"),
    )
    groups = keyed.groupBy("partition_1", "h1", "h2", "nulls").agg(F.count(F.lit(1)).alias("n"))
    return groups.groupBy("partition_1").agg(
        F.sum("n").cast("bigint").alias("linhas"),
        F.sum(F.when(F.col("n") >= 2, 1).otherwise(0)).cast("bigint").alias("grupos"),
        F.sum(F.when(F.col("n") >= 2, F.col("n") - 1).otherwise(0)).cast("bigint").alias("excedentes"),
    )


def bronze_value_audit(bronze: DataFrame) -> DataFrame:
    """Counts of values the fact build turns into NULL or reads by a default
    rule, one row per (column, problem) that occurs; a single scan and a
    single global aggregate."""
    checks = []
    for c in ["salario", "horascontratuais"]:
        col = F.col(c)
        problem = (
            F.when(col.isNull(), "nulo")
            .when(F.trim(col) == "", "vazio")
            .when(decimal_comma_text(col).isNull(), "invalido")
        )
        checks.append((c, problem, ["nulo", "vazio", "invalido"]))
    for c in ["competenciamov", "competenciadec"]:
        col = F.col(c)
        problem = F.when(col.isNull(), "nulo").when(parse_year_month(col).isNull(), "mes_invalido")
        checks.append((c, problem, ["nulo", "mes_invalido"]))
    col = F.col("saldomovimentacao")
    checks.append(("saldomovimentacao", F.when(col.isNull(), "nulo").when(~col.isin(1, -1), "fora_de_dominio"), ["nulo", "fora_de_dominio"]))
    aggs = []
    for name, problem, labels in checks:
        for lab in labels:
            aggs.append(F.sum(F.when(problem == lab, 1).otherwise(0)).alias(f"{name}|{lab}"))
    totals = bronze.agg(*aggs)
    stacked = totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(a.split("|")[0]).alias("coluna"), F.lit(a.split("|")[1]).alias("problema"), F.col(f"`{a}`").cast("bigint").alias("linhas")
                    )
                    for a in totals.columns
                ]
            )
        ).alias("p")
    ).select("p.*")
    return stacked.where(F.col("linhas") > 0)


def star_query(fact: DataFrame, dims: list[tuple[DataFrame, str]], by: list[str], count_rows: bool = True) -> DataFrame:
    """Slice the fact's flows by dimension attributes.

    ``dims`` pairs each dimension with its key (shared with the fact).  Each
    dimension is broadcast after its size is checked and left-joined, so a
    fact row without a matching dimension row keeps NULL attributes and
    totals are preserved; then hires, separations, balance (and rows) per
    ``by``, NULL being a value."""
    keys = [k for _, k in dims]
    needed = [c for c in by if c in fact.columns]
    out = fact.select(*dict.fromkeys(keys + needed + ["admissoes", "desligamentos"]))
    for dim, key in dims:
        attrs = [c for c in by if c in dim.columns and c not in out.columns]
        out = out.join(counted_broadcast(dim.select(key, *attrs)), key, "left")
    return flow_totals(out, by, count_rows=count_rows)


def star_state_month(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Flows by region and state labels of the location dimension and month;
    a municipality counts wholly under its dimension's surviving state."""
    return star_query(fact, [(dim_location, "localizacao_id")], ["regiao", "uf", DATE])


def star_section_year(fact: DataFrame, dim_occupation: DataFrame) -> DataFrame:
    """Flows by the occupation dimension's section label and year."""
    return star_query(fact, [(dim_occupation, "ocupacao_id")], ["secao", "ano"])


def dimension_attribute_conflicts(bronze: DataFrame) -> DataFrame:
    """Keys of either dimension whose bronze rows carry more than one
    attribute pair, with the rows behind the surviving (smallest) pair.

    Pairs are counted per key first (a partial aggregate), then summarised
    per key, so a hot key is never gathered raw."""

    def one(dim: str, key: str, a: str, b: str) -> DataFrame:
        pairs = bronze.groupBy(key, a, b).agg(F.count(F.lit(1)).alias("n"))
        per_key = pairs.groupBy(key).agg(
            F.count(F.lit(1)).alias("combinacoes"),
            F.sum("n").alias("linhas"),
            F.min(F.struct(a, b, "n")).alias("s"),
        )
        return per_key.where(F.col("combinacoes") > 1).select(
            F.lit(dim).alias("dimensao"),
            F.col(key).cast("bigint").alias("chave"),
            F.col("combinacoes").cast("bigint"),
            F.col("linhas").cast("bigint"),
            F.col("s.n").cast("bigint").alias("linhas_sobrevivente"),
        )

    return one("localizacao", "municipio", "uf", "regiao").unionByName(one("ocupacao", "cbo2002ocupacao", "secao", "subclasse"))


def star_reconciliation(bronze: DataFrame, fact: DataFrame, dim_location: DataFrame, dim_occupation: DataFrame) -> DataFrame:
    """The star build's invariants, each as (check, expected, obtained, ok).

    Bronze and the fact are each scanned once for their totals; the orphan
    check is a left anti join against the location keys."""
    b = bronze.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_distinct("municipio") + F.max(F.col("municipio").isNull().cast("int"))).alias("mun"),
        (F.count_distinct("cbo2002ocupacao") + F.max(F.col("cbo2002ocupacao").isNull().cast("int"))).alias("occ"),
        F.sum(F.when(F.col("saldomovimentacao") == 1, 1).otherwise(-1)).alias("saldo"),
    )
    f = fact.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("admissoes") + F.col("desligamentos") == 1, 1).otherwise(0)).alias("flags"),
        F.sum(F.col("admissoes") - F.col("desligamentos")).alias("saldo"),
    )
    orphans = (
        fact.select("localizacao_id")
        .where(F.col("localizacao_id").isNotNull())
        .join(dim_location.select("localizacao_id"), "localizacao_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    loc = dim_location.agg(F.count(F.lit(1)).alias("n"))
    occ = dim_occupation.agg(F.count(F.lit(1)).alias("n"))

    def values(df: DataFrame, items: list[tuple[str, str, object]]) -> DataFrame:
        # one (check, side, value) row per item of a single-row aggregate
        structs = [
            F.struct(F.lit(name).alias("verificacao"), F.lit(side).alias("lado"), (F.col(v) if isinstance(v, str) else F.lit(v)).cast("bigint").alias("valor"))
            for name, side, v in items
        ]
        return df.select(F.explode(F.array(*structs)).alias("p")).select("p.*")

    parts = [
        values(b, [("linhas_fato", "e", "rows"), ("chaves_localizacao", "e", "mun"), ("chaves_ocupacao", "e", "occ"), ("saldo_total", "e", "saldo")]),
        values(f, [("linhas_fato", "o", "rows"), ("soma_flags", "e", "rows"), ("soma_flags", "o", "flags"), ("saldo_total", "o", "saldo")]),
        values(loc, [("chaves_localizacao", "o", "n")]),
        values(occ, [("chaves_ocupacao", "o", "n")]),
        values(orphans, [("fato_sem_localizacao", "e", 0), ("fato_sem_localizacao", "o", "n")]),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("verificacao").agg(
        F.max(F.when(F.col("lado") == "e", F.col("valor"))).alias("esperado"),
        F.max(F.when(F.col("lado") == "o", F.col("valor"))).alias("obtido"),
    ).select("verificacao", "esperado", "obtido", (F.col("esperado") == F.col("obtido")).alias("ok"))
