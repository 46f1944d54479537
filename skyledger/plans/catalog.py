"""Publishing gold tables to the session catalog and reading them back by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GOLD_SCHEMA = "weather_gold"
GOLD_TABLES = ("hourly", "anomalies", "snapshot")


def publish(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    schema: str = GOLD_SCHEMA,
    location: str | None = None,
) -> DataFrame:
    """Copy each gold table into a managed, unpartitioned catalog table.

    The schema is created when absent (at ``location`` if given).  Each
    table's previous content is replaced.  Returns ``(table_name,
    row_count)`` counted from the published tables.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}{where}")
    for name, df in tables.items():
        df.write.mode("overwrite").format("parquet").saveAsTable(f"{schema}.{name}")
    counts = [
        spark.table(f"{schema}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in tables
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def published_tables(spark: SparkSession, schema: str = GOLD_SCHEMA) -> DataFrame:
    return spark.sql(f"SHOW TABLES IN {schema}").select(F.col("tableName").alias("table_name"))


def read_published(spark: SparkSession, name: str, schema: str = GOLD_SCHEMA) -> DataFrame:
    return spark.table(f"{schema}.{name}")
