"""Stored layers: reading a layer by path and replacing tables or partitions.

Layers are Parquet folders by default (the format is a parameter).  Writes
ask Spark to *rebalance* on the partition columns first: rows of one
partition value meet in few tasks, so each partition folder gets a few
large files, and adaptive execution splits a hot station's partition
across several tasks instead of writing it from one.

A table has a folder for each partition value, so its folders may outnumber
its megabytes.  Small tables are therefore written by as many tasks as large
ones, and reading a table lists its folders with one task for each core.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_FORMAT = "parquet"

#: Hadoop's plain access to local disks.  The default one adds a checksum file to every file, and without Hadoop's native library
#: setting each file's permissions takes a process of its own.  Parquet pages have checksums already.  Other storage is unaffected.
_PLAIN_LOCAL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Use another value of a session setting for a while."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _save_partitioned(df: DataFrame, path: str, partition_cols: list[str], fmt: str, mode: str, **options: str) -> None:
    # A session's own choice of local file access stays.
    if fmt == "parquet" and df.sparkSession.sparkContext._jsc.hadoopConfiguration().get("fs.file.impl") is None:
        options |= _PLAIN_LOCAL_FILES
    # By size alone, a small table with thousands of folders would be left to a single task.
    with _setting(df.sparkSession, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"):
        df.hint("rebalance", *partition_cols).write.format(fmt).mode(mode).options(**options).partitionBy(
            *partition_cols
        ).save(path)


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame that Spark plans itself: one made from a Python list starts Python on every core when written."""
    return spark.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)).limit(0)


def layer_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


class Scratch:
    """Tables that one run needs for a while, in a new folder of its own below ``root``, removed at the end.

    A stored table is computed once however often it is used, and rereading it needs no executor that was lost.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path, self._count = spark, f"{root}/_scratch/{uuid.uuid4().hex}", 0

    def __enter__(self) -> Scratch:
        return self

    def save(self, df: DataFrame) -> DataFrame:
        self._count += 1
        path = f"{self.path}/{self._count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __exit__(self, *_) -> None:
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def read_layer(
    spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = DEFAULT_FORMAT
) -> DataFrame:
    """Read a stored layer.  With a schema, partition values keep their declared types."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    # Folders are listed by a task each unless told otherwise, and a task costs more than listing a folder.
    cores = str(spark.sparkContext.defaultParallelism)
    with _setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", cores):
        return reader.load(path)


def read_layer_or_empty(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = DEFAULT_FORMAT
) -> DataFrame:
    if layer_exists(spark, path):
        return read_layer(spark, path, schema, fmt)
    return no_rows(spark, schema)


def overwrite_partitioned(
    df: DataFrame, path: str, partition_cols: list[str], fmt: str = DEFAULT_FORMAT
) -> None:
    """Replace a whole table, partitioned by ``partition_cols``."""
    _save_partitioned(df, path, partition_cols, fmt, "overwrite", partitionOverwriteMode="static")


def replace_partitions(
    df: DataFrame, path: str, partition_cols: list[str], fmt: str = DEFAULT_FORMAT
) -> None:
    """Replace only the partitions that ``df`` has rows for (dynamic overwrite)."""
    _save_partitioned(df, path, partition_cols, fmt, "overwrite", partitionOverwriteMode="dynamic")


def empty_partitions(
    spark: SparkSession, path: str, parts: DataFrame, schema: T.StructType, fmt: str = DEFAULT_FORMAT
) -> None:
    """Overwrite the given partitions of a table with no rows; those that hold none already stay as they are.

    A partition loses its last row rarely, so these are few and are written one by one.
    """
    stored = read_layer(spark, path, schema, fmt).select(*parts.columns, F.col("_metadata.file_path").alias("_file"))
    same = [stored[c].eqNullSafe(parts[c]) for c in parts.columns]
    jvm = spark.sparkContext._jvm
    nothing = no_rows(spark, T.StructType([f for f in schema.fields if f.name not in parts.columns]))
    files = stored.join(parts, same, "left_semi").select("_file").distinct().toLocalIterator()
    for folder in {jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(r["_file"])).getParent().toString() for r in files}:
        nothing.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "static").save(folder)


def append_partitioned(
    df: DataFrame, path: str, partition_cols: list[str], fmt: str = DEFAULT_FORMAT
) -> None:
    _save_partitioned(df, path, partition_cols, fmt, "append")


def overwrite_table(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Replace an unpartitioned table (also when ``df`` is empty)."""
    df.write.format(fmt).mode("overwrite").save(path)


def append_table(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    df.write.format(fmt).mode("append").save(path)
