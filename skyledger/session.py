"""Session settings the pipeline relies on, and where jobs may write."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


#: Java never compiles longer methods (in bytes of code), and Spark would put the reading of all fields into one.
METHOD_BYTES = "8000"


def ensure_utc(spark: SparkSession) -> None:
    """All dates, hours and minutes are UTC; pin the session time zone to it.  Also keeps generated code compilable."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", METHOD_BYTES)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared work folder, as named by ``spark.checkpoint.dir``.

    Jobs that write tables (refreshes, streams, catalog publishing) put them
    under a new folder below this root for each run.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jvm_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jvm_dir.get() if jvm_dir.isDefined() else None
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        # A single-machine session has no shared storage to name; a local
        # folder is the shared folder there.
        root = tempfile.mkdtemp(prefix="skyledger-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    return f"{shared_root(spark)}/skyledger-{purpose}-{uuid.uuid4().hex[:12]}"
