"""Building and maintaining the stored layers.

``rebuild`` writes every table anew from the landing objects, in layer order.
Tables have a folder for each day and name, and with many stations listing and
opening these folders takes longer than reading the rows.  Each layer is
therefore also kept in a few large files for the time of the run, and the next
one is derived from those, so no table is ever overwritten while it is read.

``ingest_bronze`` appends objects that land later and notes the stations and days they touch in the table
``touched``.  ``refresh_layers`` then brings the other tables up to date, recomputing only what these can change:

* silver partitions, one for each day and name that a touched station uses on a touched day;
* the dead letters of touched days: they are few, so a day's are stored together;
* hourly rows and anomaly flags of the names and stations in them (a reading shifts the rolling baseline of up
  to 1,440 later readings of its station);
* the snapshot, from each station's last day.

Every table is derived from the one before it and never from its own rows.  A run that was stopped anywhere, even
while it replaced a partition, is therefore made good by the next one: the touched stations and days are only
forgotten when all tables are done, and keys already in bronze are not appended again.  One run at a time may write.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import config
from skyledger.operators import anomalies, bronze, dedup, hourly, metrics, silver, snapshot
from skyledger.plans import catalog
from skyledger.schemas import (
    ANOMALY_COLUMNS,
    BRONZE_COLUMNS,
    BRONZE_SCHEMA,
    DEAD_LETTER_COLUMNS,
    HOURLY_COLUMNS,
    SILVER_COLUMNS,
    SNAPSHOT_COLUMNS,
    struct_of,
    BRONZE_FIELDS,
    ENRICHMENT_FIELDS,
    HOURLY_FIELDS,
)
from skyledger.session import ensure_utc
from skyledger.sources import storage

BRONZE_PARTITIONS = ["ingest_date", "city_name"]
SILVER_PARTITIONS = ["ingest_date", "city_name"]
DEAD_LETTER_PARTITIONS = ["ingest_date"]
GOLD_PARTITIONS = ["city_name"]
TOUCHED_SCHEMA = struct_of([("ingest_date", "date"), ("city_id", "string")])

SILVER_SCHEMA = struct_of(BRONZE_FIELDS + ENRICHMENT_FIELDS)
DEAD_LETTER_SCHEMA = struct_of(BRONZE_FIELDS + [("is_valid", "boolean")] + ENRICHMENT_FIELDS)
HOURLY_SCHEMA = struct_of(HOURLY_FIELDS)
ANOMALY_SCHEMA = struct_of(
    BRONZE_FIELDS
    + ENRICHMENT_FIELDS
    + [
        ("rolling_avg_temp", "double"),
        ("rolling_std_temp", "double"),
        ("temp_z_score", "double"),
        ("anomaly_type", "string"),
        ("is_anomaly", "boolean"),
    ]
)
REJECT_SCHEMA = struct_of(
    [("object_key", "string"), ("size_bytes", "bigint"), ("landed_at", "timestamp"), ("reason", "string")]
)
SNAPSHOT_SCHEMA = struct_of([(f.name, f.dataType.simpleString()) for f in SILVER_SCHEMA.fields
                             if f.name in SNAPSHOT_COLUMNS])


@dataclass(frozen=True)
class Tables:
    """Where each stored table lives below a root folder."""

    root: str
    fmt: str = storage.DEFAULT_FORMAT

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


class Refresher:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        cfg: config.PipelineConfig = config.DEFAULT,
        fmt: str = storage.DEFAULT_FORMAT,
        gold_schema: str = catalog.GOLD_SCHEMA,
        publish: bool = True,
    ):
        ensure_utc(spark)
        self.spark = spark
        self.t = Tables(root, fmt)
        self.cfg = cfg
        self.gold_schema = gold_schema
        self.publish_gold = publish

    # stored tables -----------------------------------------------------------
    def _read(self, name: str, schema, columns: list[str]) -> DataFrame:
        return storage.read_layer_or_empty(self.spark, self.t.path(name), schema, self.t.fmt).select(*columns)

    def bronze(self) -> DataFrame:
        return self._read("bronze", BRONZE_SCHEMA, BRONZE_COLUMNS)

    def rejects(self) -> DataFrame:
        return self._read("rejects", REJECT_SCHEMA, REJECT_SCHEMA.fieldNames())

    def silver(self) -> DataFrame:
        return self._read("silver", SILVER_SCHEMA, SILVER_COLUMNS)

    def dead_letter(self) -> DataFrame:
        return self._read("dead_letter", DEAD_LETTER_SCHEMA, DEAD_LETTER_COLUMNS)

    def hourly(self) -> DataFrame:
        return self._read("hourly", HOURLY_SCHEMA, HOURLY_COLUMNS)

    def anomalies(self) -> DataFrame:
        return self._read("anomalies", ANOMALY_SCHEMA, ANOMALY_COLUMNS)

    def snapshot(self) -> DataFrame:
        return self._read("snapshot", SNAPSHOT_SCHEMA, SNAPSHOT_COLUMNS)

    # full rebuild ------------------------------------------------------------
    def full_refresh(self, landing: DataFrame) -> DataFrame:
        """Rebuild every layer from ``landing`` and publish gold; returns row counts."""
        self.rebuild(landing)
        return self.layer_counts()

    def rebuild(self, landing: DataFrame, gold: bool = True) -> None:
        """Rebuild every layer from ``landing`` and publish gold.

        Without ``gold`` it ends with silver: for callers that then add readings, which builds gold from all of them.
        """
        t = self.t
        with storage.Scratch(self.spark, t.root) as scratch:
            parsed = scratch.save(bronze.parse_objects(landing))
            rows = _accepted(parsed)
            storage.overwrite_partitioned(rows.distinct(), t.path("bronze"), BRONZE_PARTITIONS, t.fmt)
            storage.overwrite_table(_rejected(parsed), t.path("rejects"), t.fmt)
            self._rebuild_from_bronze(rows, gold)

    def _rebuild_from_bronze(self, rows: DataFrame, gold: bool = True) -> None:
        """Rebuild the layers after bronze from its rows; copies among them change nothing."""
        t = self.t
        with storage.Scratch(self.spark, t.root) as scratch:
            kept = scratch.save(silver.validated(dedup.minute_winners(rows), self.cfg))
            s = silver.silver_rows(kept)
            storage.overwrite_partitioned(s, t.path("silver"), SILVER_PARTITIONS, t.fmt)
            storage.overwrite_partitioned(silver.dead_letter_rows(kept), t.path("dead_letter"), DEAD_LETTER_PARTITIONS, t.fmt)
            if gold:
                self._rebuild_gold(s)

    def _rebuild_gold(self, s: DataFrame) -> None:
        """Rebuild gold from all rows of silver, which are read several times."""
        t = self.t
        storage.overwrite_partitioned(hourly.hourly_rollup(s), t.path("hourly"), GOLD_PARTITIONS, t.fmt)
        storage.overwrite_partitioned(
            anomalies.flag_anomalies(s, self.cfg.anomaly), t.path("anomalies"), GOLD_PARTITIONS, t.fmt
        )
        self._finish(s, s)

    def _finish(self, s: DataFrame, days: DataFrame) -> None:
        """Rebuild the snapshot, publish gold and forget what was touched.  ``days`` has each station's days."""
        # Only each station's last day is read whole.
        last_days = days.groupBy("city_id").agg(F.max("ingest_date").alias("ingest_date"))
        latest = snapshot.latest_per_station(s.join(last_days, ["city_id", "ingest_date"], "left_semi"))
        storage.overwrite_table(latest.select(*SNAPSHOT_COLUMNS), self.t.path("snapshot"), self.t.fmt)
        if self.publish_gold:
            self.publish()
        storage.overwrite_table(storage.no_rows(self.spark, TOUCHED_SCHEMA), self.t.path("touched"), self.t.fmt)

    def publish(self) -> DataFrame:
        return catalog.publish(
            self.spark,
            {"hourly": self.hourly(), "anomalies": self.anomalies(), "snapshot": self.snapshot()},
            self.gold_schema,
            location=self.t.path(f"catalog/{self.gold_schema}.db"),
        )

    def layer_reconciliation(self) -> DataFrame:
        """Per station, the stored bronze rows traced through dedup, silver, dead letter and gold."""
        b = self.bronze()
        return metrics.layer_reconciliation(
            b, dedup.dropped_readings(b), self.silver(), self.dead_letter(), self.hourly(), self.anomalies()
        )

    def data_quality_report(self) -> DataFrame:
        """Per reading day, the stored bronze rows split into duplicates, invalid and clean rows."""
        b = self.bronze()
        return metrics.data_quality_report(b, dedup.dropped_readings(b), self.silver(), self.dead_letter())

    def layer_counts(self) -> DataFrame:
        one = F.count(F.lit(1))
        return metrics.measures_as_rows(
            {
                "bronze": (self.bronze(), one),
                "rejects": (self.rejects(), one),
                "silver": (self.silver(), one),
                "dead_letter": (self.dead_letter(), one),
                "hourly": (self.hourly(), one),
                "anomalies": (self.anomalies(), one),
                "snapshot": (self.snapshot(), one),
            }
        ).withColumnRenamed("measure", "layer")

    # readings from elsewhere -------------------------------------------------
    def add_readings(self, rows: DataFrame, name: str) -> DataFrame:
        """Add rows to silver that the refresh itself does not give, and rebuild gold with them.

        The rows, which have silver's columns and may have more, are also stored as table ``name``, which is
        returned.  Rows added before are not added again, so an interrupted call can be repeated.  Any refresh
        that rebuilds their partitions leaves them out; call this again afterwards.
        """
        path = self.t.path(name)
        with storage.Scratch(self.spark, self.t.root) as scratch:
            s = scratch.save(self.silver())
            before = storage.read_layer_or_empty(self.spark, path, rows.schema, self.t.fmt).select("source_file")
            known = before.union(s.select("source_file"))
            storage.append_table(rows.join(known, "source_file", "left_anti").select(*rows.columns), path, self.t.fmt)
            stored = storage.read_layer(self.spark, path, rows.schema, self.t.fmt)
            fresh = stored.join(s.select("source_file"), "source_file", "left_anti").select(*SILVER_COLUMNS)
            storage.append_partitioned(fresh, self.t.path("silver"), SILVER_PARTITIONS, self.t.fmt)
            self._rebuild_gold(s.union(fresh))
        return stored

    # incremental -------------------------------------------------------------
    def apply_new_objects(self, landing: DataFrame) -> None:
        """Absorb newly landed objects into every layer (see the module notes)."""
        if not storage.layer_exists(self.spark, self.t.path("bronze")):
            self.rebuild(landing)
            return
        self.ingest_bronze(landing)
        self.refresh_layers()

    def ingest_bronze(self, landing: DataFrame) -> None:
        """Append the accepted rows of ``landing`` that bronze lacks, and record rejects.

        Earlier bronze rows are never rewritten.  Keys are looked up in the stored rows of the same reading days:
        copies of an object have one reading time.
        """
        t = self.t
        with storage.Scratch(self.spark, t.root) as scratch:
            # New objects often lie together in few files, which would leave their parsing to few tasks.
            parsed = scratch.save(bronze.parse_objects(landing.hint("rebalance")))
            new_rows = _accepted(parsed).distinct()
            storage.append_table(new_rows.select("ingest_date", "city_id").distinct(), t.path("touched"), t.fmt)
            stored = _on_days(self.bronze().select("ingest_date", "source_file"), new_rows).select("source_file")
            storage.append_partitioned(
                new_rows.join(stored, "source_file", "left_anti").select(*BRONZE_COLUMNS), t.path("bronze"), BRONZE_PARTITIONS, t.fmt
            )
            known = self.rejects().select("object_key")
            storage.append_table(_rejected(parsed).join(known, "object_key", "left_anti").select(*REJECT_SCHEMA.fieldNames()),
                                 t.path("rejects"), t.fmt)

    def refresh_layers(self) -> None:
        """Bring every layer after bronze up to date with the rows that ``ingest_bronze`` has added."""
        t = self.t
        if not storage.layer_exists(self.spark, t.path("snapshot")):
            self._rebuild_from_bronze(self.bronze())
            return
        touched = self._read("touched", TOUCHED_SCHEMA, TOUCHED_SCHEMA.fieldNames())
        if touched.isEmpty():
            return
        with storage.Scratch(self.spark, t.root) as scratch:
            days = scratch.save(_on_days(self.bronze(), touched))
            kept = scratch.save(silver.validated(dedup.minute_winners(days), self.cfg))
            # The partitions that touched stations use on touched days.  Silver has no reading without a day or name.
            parts = _matching(days, touched, ["ingest_date", "city_id"]).select(*SILVER_PARTITIONS).dropna().distinct()
            parts = scratch.save(parts)
            self._replace("silver", silver.silver_rows(_matching(kept, parts, SILVER_PARTITIONS)), SILVER_PARTITIONS, parts)
            self._replace("dead_letter", silver.dead_letter_rows(kept), DEAD_LETTER_PARTITIONS,
                          days.select(*DEAD_LETTER_PARTITIONS).distinct())

            s = self.silver()
            uses = scratch.save(s.groupBy("city_name", "city_id").agg(F.max("ingest_date").alias("ingest_date")))
            # Every name that these stations use, on any day, and the whole history of all stations with such a name.
            changed = parts.select("city_name").distinct()
            names = scratch.save(_matching(uses, touched, ["city_id"]).select("city_name").union(changed).distinct())
            histories = scratch.save(_matching(s, _matching(uses, names, GOLD_PARTITIONS).select("city_id").distinct(), ["city_id"]))
            hours = scratch.save(hourly.hourly_rollup(_matching(histories, changed, GOLD_PARTITIONS)))
            self._replace("hourly", hours, GOLD_PARTITIONS, changed)
            scored = _matching(anomalies.flag_anomalies(histories, self.cfg.anomaly), names, GOLD_PARTITIONS)
            self._replace("anomalies", scratch.save(scored), GOLD_PARTITIONS, names)
            self._finish(s, uses)

    def _replace(self, name: str, rows: DataFrame, columns: list[str], parts: DataFrame) -> None:
        """Replace the partitions ``parts`` of a table by ``rows``, a stored table; those without rows become empty."""
        path = self.t.path(name)
        left = rows.select(*columns).distinct()
        emptied = parts.join(left, _null_safe(parts, left, columns), "left_anti")
        storage.replace_partitions(rows, path, columns, self.t.fmt)
        if not emptied.isEmpty():  # looking for their files opens the whole table
            storage.empty_partitions(self.spark, path, emptied, rows.schema, self.t.fmt)


def _accepted(parsed: DataFrame) -> DataFrame:
    """The bronze rows among parsed objects; a key listed twice gives two copies."""
    rows = parsed.filter(F.col("reject_reason").isNull()).withColumn("source_file", F.col("object_key"))
    return bronze.with_partition_columns(rows).select(*BRONZE_COLUMNS)


def _rejected(parsed: DataFrame) -> DataFrame:
    return (
        parsed.filter(F.col("reject_reason").isNotNull())
        .select("object_key", "size_bytes", "landed_at", F.col("reject_reason").alias("reason"))
        .dropDuplicates(["object_key"])
    )


def _on_days(df: DataFrame, others: DataFrame) -> DataFrame:
    """The rows of days that ``others`` has too, or of no day; other days' partitions need not be read."""
    days = others.select("ingest_date").distinct()
    return df.join(days, "ingest_date", "left_semi").select(*df.columns).union(df.filter(F.col("ingest_date").isNull()))


def _matching(df: DataFrame, others: DataFrame, columns: list[str]) -> DataFrame:
    """The rows whose ``columns`` equal those of some other row; NULL equals NULL."""
    others = others.select(*(F.col(c).alias(f"_{c}") for c in columns))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    return df.join(others, same, "left_semi")


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond
