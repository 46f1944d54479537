"""Structured Streaming over a landing drop.

New landing objects arrive as files in a drop folder (any file source:
Parquet rows of ``object_key, body, size_bytes, landed_at`` by default).
Each micro-batch is handed to ``foreachBatch``:

* ``mode="bronze"`` appends the batch's new bronze rows and rejects, and
  ``Refresher.refresh_layers`` can derive the other tables between batches;
* ``mode="layers"`` also brings silver, the dead-letter table and gold up
  to date through the same incremental step the late-arrival refresh uses.

Progress is checkpointed, so a stopped query resumes where it left off.
A batch that is replayed after a failure changes nothing twice: keys already
in bronze are not appended again and every downstream table is recomputed
from the stored tables.  No watermark is used, because no reading may be
dropped for lateness; the state that late readings need (the minute's
competitors, the station's rolling baseline) lives in the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger import config
from skyledger.plans.refresh import Refresher
from skyledger.schemas import LANDING_SCHEMA
from skyledger.sources import storage


def landing_drop_stream(
    spark: SparkSession, drop: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.format(fmt).schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(drop).select(*LANDING_SCHEMA.fieldNames())


def start(
    spark: SparkSession,
    stream: DataFrame,
    root: str,
    checkpoint: str,
    mode: str = "layers",
    cfg: config.PipelineConfig = config.DEFAULT,
    available_now: bool = True,
    fmt: str = storage.DEFAULT_FORMAT,
    publish_every: int = 1,
) -> StreamingQuery:
    """Start maintaining the tables under ``root`` from a landing stream.

    In ``layers`` mode gold is published to the catalog after every
    ``publish_every``-th batch; publishing copies whole gold tables, so a
    frequent trigger over large tables should publish less often.
    """
    if mode not in ("bronze", "layers"):
        raise ValueError(f"unknown mode {mode!r}")
    if publish_every < 1:
        raise ValueError("publish_every must be at least 1")
    refresher = Refresher(spark, root, cfg, fmt=fmt, publish=False)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if mode == "bronze":
            refresher.ingest_bronze(batch)
            return
        refresher.apply_new_objects(batch)
        if (batch_id + 1) % publish_every == 0:
            refresher.publish()

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_end(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str, mode: str = "layers") -> None:
    """Process everything available now, then stop (one resumable run)."""
    query = start(spark, stream, root, checkpoint, mode)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
