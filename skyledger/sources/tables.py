"""Reading the input tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Give a thinly split input at least one partition per core.

    Parsing JSON bodies is the CPU-heavy first step.  A large input arrives
    in many file splits and is left alone; a table stored as a few large row
    groups would otherwise be parsed by a few tasks, so it is spread
    round-robin before parsing.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access keep the input's own splits
        return df
    return df.repartition(cores) if splits < cores else df


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing objects: object_key, body, size_bytes, landed_at."""
    return spread(
        read_table(spark, folder, "landing_files").select("object_key", "body", "size_bytes", "landed_at")
    )


def api_responses(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "api_responses"))


def stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stations")
