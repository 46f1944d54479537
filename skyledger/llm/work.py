"""Intermediate tables of a job, kept in the cluster's shared work folder.

A stored table cuts the lineage: when an executor is lost, later steps reread the files instead of repeating
the work before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import new_run_folder


class WorkTables:
    """Tables of one run, below a new folder of its own."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = new_run_folder(spark, purpose)
        self._made: dict[str, str] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table and return it as read back."""
        path = f"{self.root}/{name}-{len(self._made)}"
        self._made[f"{name}-{len(self._made)}"] = path
        df.write.parquet(path)
        back = self.spark.read.schema(df.schema).parquet(path)
        back._work_path = path
        return back

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that this run saved and no longer needs."""
        for table in tables:
            path = getattr(table, "_work_path", None)
            if path in self._made.values():
                target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
