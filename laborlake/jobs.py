"""Runnable jobs over a folder of landed tables.

Each function takes a session and the folder holding the Parquet tables
(``movimentacoes``, ``planilha_layout``, ``historico_mensal``,
``linhas_antigas``, ``arquivos_fonte``, one ``<name>.parquet`` each) and
returns the job's result as a DataFrame; nothing is collected.  Jobs that
must write tables write them under a fresh folder of the session's shared
checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laborlake.operators import diagnostics, forecast, series
from laborlake.operators.aggregate import monthly_balance as _monthly_balance
from laborlake.operators.codebook import Codebook, build_codebook, codebook_coverage as _coverage, codebook_label_changes as _label_changes
from laborlake.plans import forecasting, reports, section_bridge, selective_fact
from laborlake.plans import star
from laborlake.plans.wage_gap import hiring_wage_gap as _wage_gap
from laborlake.plans.codebook_jobs import write_codebook_json as _write_json
from laborlake.session import materialize, work_dir
from laborlake.sources import catalog, landing, old_layout
from laborlake.streaming import upserts

# Domains checked for codes without labels: the dimension attributes and the
# 14 coded columns of the fact, each a column of the new-layout movements.
COVERAGE_DOMAINS = ["municipio", "uf", "regiao", "cbo2002ocupacao", "secao", "subclasse", *star.FACT_DECODED]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "movimentacoes")


def codebook(spark: SparkSession, data_dir: str) -> Codebook:
    return Codebook(build_codebook(table(spark, data_dir, "planilha_layout")))


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_fact(bronze(spark, data_dir), codebook(spark, data_dir))


def fact_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact's counting columns, without label lookups."""
    return star.fact_measures(bronze(spark, data_dir))


# ---- national and keyed balances -------------------------------------------

def monthly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net balance (hires minus everything else) per month, NULL month last."""
    return _monthly_balance(fact_counts(spark, data_dir))


def monthly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """National hires, separations, balance and rows per month, in the shape of the history file."""
    return reports.monthly_flows(fact_counts(spark, data_dir))


def monthly_balance_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows per state code and month with each month's position in its state series."""
    return reports.balance_by_state(bronze(spark, data_dir))


def monthly_balance_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows and rows per municipality code and month, NULL municipality included."""
    return reports.balance_by_municipality(bronze(spark, data_dir))


def monthly_balance_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows per occupation and month of the fact."""
    return reports.balance_by_occupation(fact_counts(spark, data_dir))


def monthly_balance_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows per industry section recorded on each movement, and month."""
    return reports.balance_by_section(bronze(spark, data_dir))


def balance_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's rows and balance as known at the end of every later declaration month."""
    return reports.balance_vintages(bronze(spark, data_dir))


def late_filing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, flagged rows and balance per declaration month and delay in months."""
    return reports.late_filing_profile(bronze(spark, data_dir))


# ---- codebook ----------------------------------------------------------------

def workbook_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """The codebook, also written as one JSON document under a work folder."""
    cb = codebook(spark, data_dir)
    _write_json(cb.df, f"{work_dir(spark, 'workbook_codebook')}/codebook_json")
    return cb.df


def write_codebook_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The codebook serialised as one JSON document, written to a work folder."""
    cb = codebook(spark, data_dir)
    return _write_json(cb.df, f"{work_dir(spark, 'write_codebook_json')}/codebook_json")


def codebook_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded values of the movements that the codebook cannot label, per domain."""
    return _coverage(bronze(spark, data_dir), codebook(spark, data_dir), COVERAGE_DOMAINS)


def codebook_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes whose label differs between workbook rows, and the label that wins."""
    return _label_changes(table(spark, data_dir, "planilha_layout"))


# ---- star schema ---------------------------------------------------------------

def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact, written partitioned by ano/mes under a work folder and read back."""
    out = f"{work_dir(spark, 'build_fact')}/tabela_fato"
    star.write_partitioned(fact(spark, data_dir), out, star.FACT_PARTITIONS)
    return star.read_star_table(spark, out, star.FACT_PARTITIONS).select(*star.FACT_COLUMNS)


def build_dim_localizacao(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location dimension, written partitioned by region and state and read back."""
    out = f"{work_dir(spark, 'build_dim_localizacao')}/tabela_dim_localizacao"
    star.write_partitioned(star.build_dim_location(bronze(spark, data_dir), codebook(spark, data_dir)), out, star.LOCATION_PARTITIONS)
    return star.read_star_table(spark, out, star.LOCATION_PARTITIONS).select("localizacao_id", "municipio", "uf", "regiao")


def build_dim_ocupacao(spark: SparkSession, data_dir: str) -> DataFrame:
    """The occupation dimension, written partitioned by section and read back."""
    out = f"{work_dir(spark, 'build_dim_ocupacao')}/tabela_dim_ocupacao"
    star.write_partitioned(star.build_dim_occupation(bronze(spark, data_dir), codebook(spark, data_dir)), out, star.OCCUPATION_PARTITIONS)
    return star.read_star_table(spark, out, star.OCCUPATION_PARTITIONS).select("ocupacao_id", "ocupacao", "secao", "subclasse")


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the star under a new work folder; the report counts
    rows and partitions of what was written."""
    out = work_dir(spark, "star_schema_build")
    return star.star_schema_build(spark, bronze(spark, data_dir), codebook(spark, data_dir), out)


def _written_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    out = work_dir(spark, "star")
    star.star_schema_build(spark, bronze(spark, data_dir), codebook(spark, data_dir), out)
    parts = {"tabela_fato": star.FACT_PARTITIONS, "tabela_dim_localizacao": star.LOCATION_PARTITIONS, "tabela_dim_ocupacao": star.OCCUPATION_PARTITIONS}
    return {name: star.read_star_table(spark, f"{out}/{name}", p) for name, p in parts.items()}


def star_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows by region and state labels and month: the fact's counts joined to the location dimension."""
    dim = star.build_dim_location(bronze(spark, data_dir), codebook(spark, data_dir))
    return reports.star_state_month(fact_counts(spark, data_dir), materialize(dim))


def star_section_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows by the occupation dimension's section label and year: the fact's counts joined to the dimension."""
    dim = star.build_dim_occupation(bronze(spark, data_dir), codebook(spark, data_dir))
    counts = fact_counts(spark, data_dir).drop("secao")
    return reports.star_section_year(counts, materialize(dim))


def star_section_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows by section and year that count each occupation in all its sections
    by weight; the weights are written as one more table of the star schema."""
    out = f"{work_dir(spark, 'star_section_bridge')}/tabela_ponte_secao"
    section_bridge.section_bridge(bronze(spark, data_dir)).write.parquet(out)
    return section_bridge.section_totals(fact_counts(spark, data_dir).drop("secao"), spark.read.parquet(out), codebook(spark, data_dir))


def municipality_quarter_profile(spark: SparkSession, data_dir: str, municipality: int | None = None, quarter: int = 4) -> DataFrame:
    """Occupations that one municipality gained and lost in a quarter of every
    year, from a fact and a month dimension written for such questions. Without
    a code, the municipality with the most movements."""
    out = work_dir(spark, "municipality_quarter_profile")
    movements, whole = bronze(spark, data_dir), fact(spark, data_dir)
    selective_fact.write_selective_fact(whole, f"{out}/tabela_fato")
    stored = selective_fact.stored_fact(spark, f"{out}/tabela_fato", whole)
    selective_fact.month_dimension(stored).write.parquet(f"{out}/tabela_dim_mes")
    if municipality is None:
        municipality = selective_fact.busiest_municipality(movements)
    occupations = star.build_dim_occupation(movements, codebook(spark, data_dir))
    return selective_fact.municipality_quarter(stored, spark.read.parquet(f"{out}/tabela_dim_mes"), occupations, municipality, quarter)


def star_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star build's invariants checked against bronze."""
    t = _written_star(spark, data_dir)
    return reports.star_reconciliation(bronze(spark, data_dir), t["tabela_fato"], t["tabela_dim_localizacao"], t["tabela_dim_ocupacao"])


def dimension_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension keys whose movements carry more than one attribute pair."""
    return reports.dimension_attribute_conflicts(bronze(spark, data_dir))


# ---- fact reports --------------------------------------------------------------

def decoded_label_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard slices: flows per month and label of each decoded attribute."""
    return reports.decoded_label_monthly_counts(fact_counts(spark, data_dir), codebook(spark, data_dir))


def salary_by_occupation_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hiring salary count, mean, minimum and maximum per occupation and year."""
    return reports.salary_by_occupation_year(fact_counts(spark, data_dir))


def salary_by_sex_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hires, mean hiring salary and mean contract hours per year and sex label."""
    return reports.salary_by_sex_year(fact(spark, data_dir))


def hiring_wage_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly gap between women's and men's hiring salaries, raw and among comparable hires."""
    return _wage_gap(bronze(spark, data_dir))


def salary_quantiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of hiring salary per state and year."""
    return reports.salary_quantiles_by_state(bronze(spark, data_dir))


def distinct_occupations_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hires and distinct hiring occupations per state and year."""
    return reports.distinct_occupations_by_state(bronze(spark, data_dir))


def top_municipalities_by_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten municipalities with the largest yearly balance, per year, with names."""
    return reports.top_municipalities_by_balance(bronze(spark, data_dir), codebook(spark, data_dir))


def repeated_movement_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated movement rows per landing month, reported and kept."""
    return reports.repeated_movement_rows(bronze(spark, data_dir))


def bronze_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of bronze values that the fact build turns into NULL or reads by a default rule."""
    return reports.bronze_value_audit(bronze(spark, data_dir))


# ---- series, diagnostics and forecasts ----------------------------------------

def _national(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national series, checkpointed: the diagnostics read it several times."""
    return materialize(forecasting.consolidated_series(table(spark, data_dir, "historico_mensal"), fact_counts(spark, data_dir)))


def _states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zero-filled state series, checkpointed for the same reason."""
    return materialize(forecasting.state_series(bronze(spark, data_dir)))


def consolidated_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national series: history stacked with the new-layout monthly balance."""
    return _national(spark, data_dir)


def seasonal_difference_12(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag-12 difference of the national series by row position."""
    return series.seasonal_difference(_national(spark, data_dir)).select("pos", "data_movimentacao", "saldo", "diferenca")


def zero_filled_state_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state's monthly series over one common span, zero-filled."""
    return _states(spark, data_dir)


def seasonal_difference_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's balance against the same month one year earlier."""
    return series.seasonal_difference(_states(spark, data_dir), ["uf"]).select("uf", "pos", "data_movimentacao", "saldo", "diferenca")


def series_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last five rows of the national series and of each state series."""
    named = forecasting.named_series(_national(spark, data_dir), _states(spark, data_dir))
    return series.tail_rows(named, ["serie"], 5).select("serie", "pos", "data_movimentacao", "saldo")


def future_month_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 35 months after each series' last month."""
    named = forecasting.named_series(_national(spark, data_dir), _states(spark, data_dir))
    return series.future_axis(named, ["serie"], forecasting.HORIZON)


def series_quality_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each series may be diagnosed and forecast, and why not."""
    by_state = materialize(reports.balance_by_state(bronze(spark, data_dir)))
    return forecasting.series_quality_report(_national(spark, data_dir), by_state, series.zero_fill(by_state, "uf"))


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test of the national series."""
    national = _national(spark, data_dir)
    return diagnostics.adf_test(national, forecasting.national_status(national))


def adf_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test of every zero-filled state series."""
    states = _states(spark, data_dir)
    return diagnostics.adf_test(states, forecasting.state_status(states), ["uf"])


def autocorrelation_correlogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlogram of the whole national series at every lag."""
    return diagnostics.correlogram(_national(spark, data_dir))


def acf_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACF at lags 0-40 of the national series after 13 rows, with Bartlett bands."""
    return diagnostics.acf_with_bands(_national(spark, data_dir))


def pacf_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """PACF of the same slice of the national series, with a flat band."""
    return diagnostics.pacf_band(_national(spark, data_dir))


def acf_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACF with Bartlett bands for every zero-filled state series."""
    return diagnostics.acf_with_bands(_states(spark, data_dir), ["uf"])


def sarima_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal ARIMA (1,1,1)(1,1,1,12) fitted to the national series."""
    national = _national(spark, data_dir)
    return forecast.sarima_fit(national, forecasting.national_status(national))


def sarima_fit_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal ARIMA fitted to every zero-filled state series in parallel."""
    states = _states(spark, data_dir)
    return forecast.sarima_fit(states, forecasting.state_status(states), ["uf"])


def sarima_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dynamic in-sample prediction of positions 130-149 of the national series."""
    return forecasting.sarima_backtest(_national(spark, data_dir))


def sarima_holdout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest of positions 130-149 with a fit on the earlier positions only."""
    return forecasting.sarima_holdout_backtest(_national(spark, data_dir))


def sarima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dynamic prediction from three months before the end to 35 months past it."""
    return forecasting.sarima_forecast(_national(spark, data_dir))


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and forecast national balance on one monthly axis."""
    return forecasting.forecast_report(_national(spark, data_dir))


def forecast_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and forecast balance of every state series."""
    return forecasting.forecast_by_state(_states(spark, data_dir))


def seasonal_naive_forecast_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-coefficient seasonal ARIMA forecast of every occupation series,
    zero-filled over the common span: thousands of skewed series handled by
    joins and windows, with no per-series Python.  Movements without an
    occupation are a series of their own."""
    by_occ = reports.balance_by_occupation(fact_counts(spark, data_dir))
    filled = materialize(series.zero_fill(materialize(by_occ), "ocupacao_id"))
    return series.seasonal_naive_forecast(filled, ["ocupacao_id"])


def seasonal_naive_forecast_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-coefficient seasonal ARIMA forecast of every state series."""
    return series.seasonal_naive_forecast(_states(spark, data_dir), ["uf"])


# ---- landing, old layout and catalog -------------------------------------------

def source_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored listing of the landing tree, described path by path."""
    return landing.describe_paths(table(spark, data_dir, "arquivos_fonte"))


def select_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed files ingestion takes, their destination and whether to expand them."""
    return landing.select_source_files(table(spark, data_dir, "arquivos_fonte"))


def old_layout_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad old-layout lines, written to a quarantine table and read back."""
    out = f"{work_dir(spark, 'old_layout_line_audit')}/quarentena"
    old_layout.line_audit(table(spark, data_dir, "linhas_antigas")).write.parquet(out)
    return spark.read.parquet(out)


def register_silver_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the star schema, then register its three folders in
    the ``silver`` database with all partitions discovered."""
    out = work_dir(spark, "register_silver_tables")
    star.star_schema_build(spark, bronze(spark, data_dir), codebook(spark, data_dir), out)
    parts = {"tabela_fato": star.FACT_PARTITIONS, "tabela_dim_localizacao": star.LOCATION_PARTITIONS, "tabela_dim_ocupacao": star.OCCUPATION_PARTITIONS}
    return catalog.register_tables(spark, out, "silver", parts)


# ---- tables kept up to date batch by batch ---------------------------------------

def state_balance_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state-by-month balance combined from one partition of partial sums
    per declared month, which a repeated month replaces."""
    out = f"{work_dir(spark, 'state_balance_upsert')}/saldo_por_declaracao"
    upserts.merge_batches(upserts.state_increments(bronze(spark, data_dir)), out)
    return upserts.state_balance(spark, out)


def dim_location_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location dimension combined from the attribute pairs that each
    declared month brought."""
    out = f"{work_dir(spark, 'dim_location_upsert')}/candidatos"
    upserts.merge_batches(upserts.location_candidates(bronze(spark, data_dir)), out)
    return upserts.location_dimension(spark, out, codebook(spark, data_dir))
