"""Catalog registration of written tables.

Each table folder becomes an external Parquet table: the data columns are
read from the files, partition columns are declared as text (so 'ano' = '2021'
and 'mes' = '3' read back as written, and a NULL partition value reads back
as NULL), and existing partition folders are discovered.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_table(spark: SparkSession, database: str, table: str, path: str, partition_by: Sequence[str]) -> str:
    """Create or replace ``database.table`` over ``path`` and discover its
    partitions; returns the qualified name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    name = f"{_quote(database)}.{_quote(table)}"
    prev = spark.conf.get("spark.sql.sources.partitionColumnTypeInference.enabled")
    spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    try:
        schema = spark.read.parquet(path).schema
    finally:
        spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", prev)
    data = [f for f in schema.fields if f.name not in partition_by]
    cols = [f"{_quote(f.name)} {f.dataType.simpleString()}" for f in data] + [f"{_quote(p)} STRING" for p in partition_by]
    location = path.replace("'", "\\'")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({', '.join(cols)}) USING parquet "
        f"PARTITIONED BY ({', '.join(_quote(p) for p in partition_by)}) LOCATION '{location}'"
    )
    spark.catalog.recoverPartitions(f"{database}.{table}")
    return f"{database}.{table}"


def register_tables(spark: SparkSession, root: str, database: str, tables: Mapping[str, Sequence[str]]) -> DataFrame:
    """Register every ``root/<table>`` folder with its partition columns and
    report ``(tabela, colunas_particao, linhas, particoes)`` as read back
    through the catalog."""
    reports = []
    for table, parts in tables.items():
        qualified = register_table(spark, database, table, f"{root}/{table}", parts)
        n_parts = spark.sql(f"SHOW PARTITIONS {qualified}").count()
        rows = spark.table(qualified).count()
        reports.append((table, list(parts), rows, n_parts))
    schema = T.StructType(
        [
            T.StructField("tabela", T.StringType()),
            T.StructField("colunas_particao", T.ArrayType(T.StringType())),
            T.StructField("linhas", T.LongType()),
            T.StructField("particoes", T.LongType()),
        ]
    )
    return spark.createDataFrame(reports, schema)


def sql_query(spark: SparkSession, text: str) -> DataFrame:
    """Run Spark SQL over catalog tables; the result stays distributed.

    Identifiers are bare or back-quoted (double quotes are string literals
    in Spark SQL)."""
    return spark.sql(text)


# Net balance per movement month over a registered fact table, NULL month
# last; ``{table}`` is the qualified table name.
MONTHLY_BALANCE_SQL = """
SELECT data_movimentacao, CAST(SUM(admissoes - desligamentos) AS BIGINT) AS saldo
FROM {table}
GROUP BY data_movimentacao
ORDER BY data_movimentacao ASC NULLS LAST
"""


def monthly_balance_sql(spark: SparkSession, table: str) -> DataFrame:
    """The monthly balance as one SQL query over a registered fact table."""
    return sql_query(spark, MONTHLY_BALANCE_SQL.format(table=table))
