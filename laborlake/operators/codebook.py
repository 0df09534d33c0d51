"""Codebooks: code lists turned into one label per (domain, code), and the
decoding of coded columns against them.

A codebook is a long DataFrame ``(dominio, codigo, rotulo)`` unique on
``(dominio, codigo)``.  Codes are compared as text, so '01' and '1' are
different codes.  Decoding never drops or multiplies a row, and an unknown
or NULL code gives a NULL label:

* a domain of at most ``INLINE_MAX_ENTRIES`` codes (the coded attributes) is
  looked up in a literal map, fetched for all small domains in one job;
* a larger domain (municipalities, occupations) is a left equi-join with the
  domain's rows broadcast once their size has been checked, or a shuffle
  join beyond ``MAX_BROADCAST_ROWS``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.functions.text import ascii_fold
from laborlake.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from laborlake.session import materialize

# Domains with at most this many codes are looked up as literal maps.
INLINE_MAX_ENTRIES = 256


def build_codebook(layout_rows: DataFrame) -> DataFrame:
    """Scanned workbook rows ``(arquivo, aba, linha, codigo, descricao)`` ->
    codebook ``(dominio, codigo, rotulo)``.

    On a code listed more than once the row with the greatest
    ``(arquivo, linha)`` wins (a later revision file, then a later row), even
    when its label is NULL.  Labels are ASCII-folded.  ``max`` of a struct is
    a partial aggregate, so repeated codes are combined before the shuffle.
    """
    winner = F.max(F.struct("arquivo", "linha", "descricao")).alias("w")
    return (
        layout_rows.groupBy(F.col("aba").alias("dominio"), F.col("codigo"))
        .agg(winner)
        .select("dominio", "codigo", ascii_fold(F.col("w.descricao")).alias("rotulo"))
    )


class Codebook:
    """A codebook DataFrame plus the per-domain sizes needed to plan lookups.

    The sizes come from one small aggregate (one row per domain), which also
    lets a job fail before writing anything when a domain it needs is missing.
    """

    def __init__(self, df: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS, max_inline_entries: int = INLINE_MAX_ENTRIES):
        # not persisted: Spark would match a later read of the same path to the
        # cached labels, even after the files changed
        self.df = materialize(df)
        self.max_broadcast_rows = max_broadcast_rows
        self.max_inline_entries = max_inline_entries
        self._sizes: dict[str, int] | None = None
        self._inline: dict[str, dict[str, str | None]] | None = None

    @property
    def sizes(self) -> dict[str, int]:
        if self._sizes is None:
            rows = self.df.groupBy("dominio").count().collect()
            self._sizes = {r["dominio"]: r["count"] for r in rows}
        return self._sizes

    def require(self, domains: Iterable[str]) -> None:
        missing = sorted(set(domains) - set(self.sizes))
        if missing:
            raise ValueError(f"codebook lacks the sheets {missing}")

    def inline_maps(self) -> dict[str, dict[str, str | None]]:
        """Entries of every domain small enough to inline, fetched in one job.

        Attribute code lists hold a handful of entries each; as literal maps
        they are looked up inside the generated code of the scan stage, with
        no join and no broadcast job per column."""
        if self._inline is None:
            small = [d for d, n in self.sizes.items() if n <= self.max_inline_entries]
            rows = self.df.where(F.col("dominio").isin(small)).collect() if small else []
            maps: dict[str, dict[str, str | None]] = {d: {} for d in small}
            for r in rows:
                maps[r["dominio"]][r["codigo"]] = r["rotulo"]
            self._inline = maps
        return self._inline

    def domain(self, name: str) -> DataFrame:
        """``(codigo, rotulo)`` of one domain, broadcast when its size allows."""
        rows = self.df.where(F.col("dominio") == name).select("codigo", "rotulo")
        return broadcast_if_small(rows, self.sizes.get(name, 0), self.max_broadcast_rows)

    def all_domains(self) -> DataFrame:
        total = sum(self.sizes.values())
        return broadcast_if_small(self.df, total, self.max_broadcast_rows)


def as_codebook(codebook: DataFrame | Codebook) -> Codebook:
    return codebook if isinstance(codebook, Codebook) else Codebook(codebook)


def code_text(c: Column | str) -> Column:
    """A code as the text it is matched on: integers in plain decimal, text as is."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def lookup_labels(df: DataFrame, codebook: DataFrame | Codebook, lookups: Mapping[str, tuple[str, Column | str]]) -> DataFrame:
    """Add label columns: ``lookups[out_name] = (domain, code expression)``,
    matching ``code_text(expr)`` against the domain's codes; the input's
    columns and row count are unchanged.
    """
    cb = as_codebook(codebook)
    cb.require({d for d, _ in lookups.values()})
    inline = cb.inline_maps()
    out = df
    added = []
    for i, (name, (dom, expr)) in enumerate(lookups.items()):
        lab = f"__lk_label_{i}"
        if dom in inline:
            out = out.withColumn(lab, F.try_element_at(literal_map(inline[dom]), code_text(expr)))
        else:
            key = f"__lk_code_{i}"
            side = cb.domain(dom).select(F.col("codigo").alias(key), F.col("rotulo").alias(lab))
            out = out.join(side, code_text(expr) == F.col(key), "left").drop(key)
        added.append((lab, name))
    return out.withColumnsRenamed(dict(added))


def literal_map(entries: Mapping[str, str | None]) -> Column:
    """A ``map<string,string>`` literal of code -> label."""
    if not entries:
        return F.create_map().cast("map<string,string>")
    items = []
    for k, v in sorted(entries.items()):
        items += [F.lit(k), F.lit(v).cast("string")]
    return F.create_map(*items)


def decode_replace(df: DataFrame, codebook: DataFrame | Codebook, columns: Mapping[str, str]) -> DataFrame:
    """Replace coded columns by their labels: ``columns[src] = out_name``.

    The label comes from the domain named like the source column; the code is
    lost, an unknown code becomes NULL.  Column order follows the input, with
    each replaced column at its source's place.
    """
    lookups = {f"__dec_{src}": (src, F.col(src)) for src in columns}
    joined = lookup_labels(df, codebook, lookups)
    cols = []
    for c in df.columns:
        if c in columns:
            cols.append(F.col(f"__dec_{c}").alias(columns[c]))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def codebook_label_changes(layout_rows: DataFrame) -> DataFrame:
    """Codes whose folded label differs between workbook rows.

    One row per (sheet, code) with at least two distinct folded labels (NULL
    counted once): rows for the pair, distinct labels and the winning label
    of :func:`build_codebook`, all from one aggregation.
    """
    folded = ascii_fold(F.col("descricao"))
    agg = layout_rows.groupBy(F.col("aba").alias("dominio"), "codigo").agg(
        F.count(F.lit(1)).alias("n_linhas"),
        (F.count_distinct(folded) + F.max(F.when(folded.isNull(), 1).otherwise(0))).alias("n_rotulos"),
        F.max(F.struct("arquivo", "linha", "descricao")).alias("w"),
    )
    return agg.where(F.col("n_rotulos") >= 2).select(
        "dominio",
        "codigo",
        F.col("n_linhas").cast("bigint"),
        F.col("n_rotulos").cast("bigint"),
        ascii_fold(F.col("w.descricao")).alias("rotulo_vencedor"),
    )


def codebook_coverage(df: DataFrame, codebook: DataFrame | Codebook, domains: Iterable[str]) -> DataFrame:
    """Coded values the codebook cannot label, with how many rows carry each.

    ``domains`` name columns of ``df`` and, at the same time, codebook sheets.
    The columns are unpivoted to ``(dominio, valor)`` and counted with a
    partial aggregate before any shuffle, so only distinct values reach the
    lookup; a value is reported when its domain has no entry for it or the
    entry's label is NULL.  A missing sheet reports every value.
    """
    cb = as_codebook(codebook)
    domains = list(domains)
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dominio"), code_text(d).alias("valor")) for d in domains])
        ).alias("p")
    ).select("p.dominio", "p.valor")
    counts = stacked.where(F.col("valor").isNotNull()).groupBy("dominio", "valor").agg(F.count(F.lit(1)).alias("linhas"))
    entries = cb.all_domains().select(
        F.col("dominio").alias("e_dominio"), F.col("codigo").alias("e_codigo"), F.col("rotulo").alias("e_rotulo")
    )
    joined = counts.join(
        entries, (counts["dominio"] == entries["e_dominio"]) & (counts["valor"] == entries["e_codigo"]), "left"
    )
    return joined.where(F.col("e_codigo").isNull() | F.col("e_rotulo").isNull()).select(
        "dominio",
        "valor",
        F.col("linhas").cast("bigint"),
        F.col("e_codigo").isNotNull().alias("rotulo_nulo"),
    )
