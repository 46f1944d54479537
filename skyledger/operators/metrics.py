"""Counts that verify each layer and reconcile the layers with each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.features import minute_start


def counts_by(df: DataFrame, column: str) -> DataFrame:
    """Rows per value of ``column`` (NULL forms one group), ordered by value, NULL first."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.col(column).asc_nulls_first()
    )


def one_row(measures: dict[str, tuple[DataFrame, Column]]) -> DataFrame:
    """Combine scalar aggregates of several DataFrames into a single row.

    Each aggregate is computed where its data lives; the results are tagged
    and folded into one row without joining the inputs.
    """
    parts = [
        df.agg(agg.cast("bigint").alias("value")).select(F.lit(name).alias("measure"), "value")
        for name, (df, agg) in measures.items()
    ]
    tall = parts[0]
    for p in parts[1:]:
        tall = tall.unionByName(p)
    return tall.agg(
        *[
            F.coalesce(F.max(F.when(F.col("measure") == name, F.col("value"))), F.lit(0))
            .cast("bigint")
            .alias(name)
            for name in measures
        ]
    )


def measures_as_rows(measures: dict[str, tuple[DataFrame, Column]]) -> DataFrame:
    """Several scalar aggregates as ``(measure, row_count)`` rows."""
    parts = [
        df.agg(agg.cast("bigint").alias("row_count")).select(F.lit(name).alias("measure"), "row_count")
        for name, (df, agg) in measures.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedup_counts(bronze: DataFrame) -> DataFrame:
    """Rows before the minute dedup, rows kept, and duplicates removed.

    Dedup keeps one row per (station, minute) group, NULL-time rows forming
    one group per station, so the kept count is the number of groups: a
    hash aggregate with map-side combining, no ranking needed.
    """
    groups = bronze.groupBy("city_id", minute_start().alias("_minute")).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.sum("_n").cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_kept"),
    ).withColumn("duplicates_removed", F.col("rows_before") - F.col("rows_kept"))


def validity_counts(kept: DataFrame) -> DataFrame:
    return kept.agg(
        F.count_if(F.col("is_valid")).alias("valid_count"),
        F.count_if(~F.col("is_valid")).alias("invalid_count"),
    )


def _tagged(df: DataFrame, key: Column, layer: str, n: Column | None = None) -> DataFrame:
    """Rows of one layer as (key, layer, count, station) ledger entries."""
    return df.select(
        key.alias("_key"),
        F.lit(layer).alias("_layer"),
        (n if n is not None else F.lit(1)).cast("bigint").alias("_n"),
        F.col("city_id").alias("_station"),
    )


def _sum_layer(layer: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("_layer") == layer, F.col("_n"))), F.lit(0)).cast("bigint")


def layer_reconciliation(
    bronze: DataFrame,
    dropped: DataFrame,
    silver: DataFrame,
    dead_letter: DataFrame,
    hourly: DataFrame,
    anomalies: DataFrame,
) -> DataFrame:
    """Per station, bronze rows traced through dedup, validation and gold.

    All layers are tagged and stacked, then aggregated once per station,
    so the check costs a single shuffle of small tagged rows.
    """
    key = F.col("city_id")
    ledger = (
        _tagged(bronze, key, "bronze")
        .unionByName(_tagged(dropped, key, "duplicates"))
        .unionByName(_tagged(silver, key, "silver"))
        .unionByName(_tagged(dead_letter, key, "dead_letter"))
        .unionByName(_tagged(hourly, key, "hourly", F.col("reading_count")))
        .unionByName(_tagged(anomalies, key, "anomalies"))
    )
    out = ledger.groupBy(F.col("_key").alias("city_id")).agg(
        _sum_layer("bronze").alias("bronze_rows"),
        _sum_layer("duplicates").alias("duplicates"),
        _sum_layer("silver").alias("silver_rows"),
        _sum_layer("dead_letter").alias("dead_letter_rows"),
        _sum_layer("hourly").alias("hourly_readings"),
        _sum_layer("anomalies").alias("anomaly_rows"),
    )
    out = out.filter(F.col("bronze_rows") > 0)
    return out.withColumn(
        "balanced",
        (F.col("bronze_rows") == F.col("duplicates") + F.col("silver_rows") + F.col("dead_letter_rows"))
        & (F.col("hourly_readings") == F.col("silver_rows"))
        & (F.col("silver_rows") == F.col("anomaly_rows")),
    )


def data_quality_report(
    bronze: DataFrame, dropped: DataFrame, silver: DataFrame, dead_letter: DataFrame
) -> DataFrame:
    """Per reading day: bronze rows split into duplicates, invalid and clean rows."""
    ledger = (
        _tagged(bronze, F.col("ingest_date"), "bronze")
        .unionByName(_tagged(dropped, F.to_date("minute_start"), "duplicates"))
        .unionByName(_tagged(dead_letter, F.col("ingest_date"), "invalid"))
        .unionByName(_tagged(silver, F.col("ingest_date"), "silver"))
    )
    out = ledger.groupBy(F.col("_key").alias("ingest_date")).agg(
        _sum_layer("bronze").alias("bronze_rows"),
        _sum_layer("duplicates").alias("duplicates"),
        _sum_layer("invalid").alias("invalid_rows"),
        _sum_layer("silver").alias("silver_rows"),
        F.count_distinct(F.when(F.col("_layer") == "silver", F.col("_station"))).alias("stations"),
    )
    return out.filter(F.col("bronze_rows") > 0)


def gold_summary_in_one_pass(anomalies: DataFrame) -> DataFrame:
    """Gold summary from the anomaly rows alone.

    Every silver reading has one anomaly row, an hourly row exists for each
    distinct (station, name, country, hour) and a snapshot row for each
    station, so one aggregate over the anomaly rows yields all four counts.
    """
    hour_key = F.struct("city_id", "city_name", "country", F.date_trunc("hour", "event_timestamp"))
    return anomalies.agg(
        F.count_distinct(hour_key).alias("hourly_rows"),
        F.count(F.lit(1)).alias("anomaly_rows"),
        F.count_if(F.col("is_anomaly")).alias("flagged_rows"),
        F.count_distinct("city_id").alias("snapshot_cities"),
    )


def gold_summary(hourly: DataFrame, anomalies: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Gold summary counted from the three gold tables (for stored tables)."""
    return one_row(
        {
            "hourly_rows": (hourly, F.count(F.lit(1))),
            "anomaly_rows": (anomalies, F.count(F.lit(1))),
            "flagged_rows": (anomalies, F.count_if(F.col("is_anomaly"))),
            "snapshot_cities": (snapshot, F.count(F.lit(1))),
        }
    )
