"""From landed files to a stored national forecast, path to path.

Both entry points run in the session they are given, local or on a cluster, and
replace what an earlier run wrote. The forecast reads the fact by its name in the
catalogue, so it can be repeated alone after the fact has changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.operators import forecast, series
from laborlake.operators.codebook import Codebook, build_codebook
from laborlake.plans import star
from laborlake.plans.forecasting import DATE, HORIZON, national_status
from laborlake.session import materialize
from laborlake.sources import catalog
from laborlake.sources.history import scan_history_csv
from laborlake.sources.workbooks import scan_workbooks

STAR_PARTITIONS = {
    "tabela_fato": star.FACT_PARTITIONS,
    "tabela_dim_localizacao": star.LOCATION_PARTITIONS,
    "tabela_dim_ocupacao": star.OCCUPATION_PARTITIONS,
}


def _publish(spark: SparkSession, df: DataFrame, out_root: str, database: str, table: str) -> DataFrame:
    df.write.mode("overwrite").option("path", f"{out_root}/{table}").saveAsTable(f"{database}.{table}")
    return spark.table(f"{database}.{table}")


def bronze_to_forecast(spark: SparkSession, bronze_path: str, workbooks_path: str, history_path: str, out_root: str, database: str) -> DataFrame:
    """Build the star schema under ``out_root`` from new-layout bronze and the
    layout workbooks, register its tables in ``database``, and forecast from them."""
    codebook = Codebook(build_codebook(scan_workbooks(spark, workbooks_path)))
    star.star_schema_build(spark, spark.read.parquet(bronze_path), codebook, out_root)
    for table, partitions in STAR_PARTITIONS.items():
        catalog.register_table(spark, database, table, f"{out_root}/{table}", partitions)
    return forecast_registered_fact(spark, history_path, out_root, database)


def forecast_registered_fact(spark: SparkSession, history_path: str, out_root: str, database: str) -> DataFrame:
    """Forecast the national balance from ``database.tabela_fato`` as it is now,
    stacked on the history file.

    The fitted coefficients are stored as ``coeficientes`` and the report as
    ``previsao_nacional``, which is returned: observed months, then the months
    ahead, with a forecast from three months before the end on. A series unfit
    for a forecast has none.
    """
    balance = catalog.monthly_balance_sql(spark, f"{database}.tabela_fato").where(F.col(DATE).isNotNull())
    national = materialize(series.consolidate(scan_history_csv(spark, history_path), balance, "historico", "novo", "_c0"))
    fits = _publish(spark, forecast.sarima_fit(national, national_status(national)), out_root, database, "coeficientes")
    ahead = series.future_axis(national, [], HORIZON).select("pos", DATE, F.lit(None).cast("bigint").alias("saldo"))
    months = national.select("pos", DATE, "saldo").unionByName(ahead)
    report = months.join(forecast.sarima_predict(national, fits, [], end_offset=HORIZON - 1).select("pos", "previsao"), "pos", "left")
    return _publish(spark, report.select("pos", DATE, "saldo", "previsao"), out_root, database, "previsao_nacional")
