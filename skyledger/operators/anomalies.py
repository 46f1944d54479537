"""Rolling z-score anomaly flags.

Each silver reading is compared with its station's trailing frame: the
reading itself and up to ``preceding_rows`` earlier silver readings of the
same ``city_id`` ordered by event time (a row count, not a time span).

A bounded sliding frame makes Spark re-aggregate the whole frame for every
row, ``rows × 1,441`` work.  The default method aggregates each row only twice.
A station's readings are cut into chunks as long as a frame, so each frame is the
end of one chunk and the beginning of the next.  Both are running aggregates, one
forwards and one backwards, and two such aggregates merge into the frame's.
Nothing is ever subtracted from a larger sum, so readings that differ in a late
decimal keep their deviation.  ``method="frame"`` keeps the direct window-frame
form as a cross-check.

A long station history is shared out to several tasks: blocks of whole days, each
with the readings before it that its first frames reach back to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger import config
from skyledger.schemas import ANOMALY_COLUMNS

# Readings of one station that a task handles together, about: two weeks of minutes.
BLOCK_ROWS = 20_160


def _station_order() -> Window:
    return Window.partitionBy("city_id").orderBy("event_timestamp", "source_file")


def _in_blocks(silver: DataFrame, span: int, block_rows: int) -> DataFrame:
    """Silver rows with the block they belong to, ``_block``, and those that a later block needs again.

    A row's place in its station's history follows from the number of readings on each earlier day, so only one
    row for each station and day has to be put in order.  ``_own`` tells a block's own rows.
    """
    day = F.coalesce(F.to_date("event_timestamp"), F.to_date(F.lit("0001-01-01")))
    rows = silver.withColumn("_day", day)
    counts = rows.groupBy(F.col("city_id").alias("_city"), F.col("_day").alias("_date")).agg(F.count("*").alias("_rows"))
    end = F.sum("_rows").over(Window.partitionBy("_city").orderBy("_date"))
    first = F.floor((end - F.col("_rows")) / block_rows)
    # The last block, of those that the station has, with a frame that can begin on this day.
    total = F.sum("_rows").over(Window.partitionBy("_city"))
    last = F.floor(F.least(end + F.lit(span - 2), total - 1) / block_rows)
    days = counts.select("_city", "_date", first.alias("_first"), F.sequence(first, last).alias("_blocks"))
    same_day = rows["city_id"].eqNullSafe(days["_city"]) & (rows["_day"] == days["_date"])
    return (rows.join(days, same_day).select(*silver.columns, "_first", F.explode("_blocks").alias("_block"))
            .withColumn("_own", F.col("_block") == F.col("_first")).drop("_first"))


def _running(order: Window) -> Column:
    """Count, mean and sum of squared deviations from there to the chunk's start, around the chunk's first value.

    Around a value from the frame itself, close readings leave small numbers that lose no digits.
    """
    off = F.col("temperature_celsius") - F.col("_pivot")
    count = F.count("*").over(order).cast("double")
    return F.struct(count.alias("n"), F.col("_pivot").alias("pivot"), F.avg(off).over(order).alias("mean"),
                    (F.var_pop(off).over(order) * count).alias("squares"), F.col("_chunk").alias("chunk"))


def rolling_stats_blocks(silver: DataFrame, rules: config.AnomalyRules, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rolling mean and deviation; ``silver`` is read twice, so it should be a stored table."""
    span = rules.preceding_rows + 1
    time = [F.col("event_timestamp").asc(), F.col("source_file").asc()]
    block = Window.partitionBy("city_id", "_block")
    chunk = Window.partitionBy("city_id", "_block", "_chunk")
    backwards = chunk.orderBy(F.col("event_timestamp").desc(), F.col("source_file").desc())
    rows = _in_blocks(silver, span, max(block_rows, span))
    rows = rows.withColumn("_chunk", F.floor((F.row_number().over(block.orderBy(*time)) - 1) / span))
    for name, order in (("_rest", backwards), ("_start", chunk.orderBy(*time))):
        rows = rows.withColumn("_pivot", F.first("temperature_celsius").over(order)).withColumn(name, _running(order))
    # The end of the chunk before, from where this row's frame begins; none if the frame lies in one chunk.
    before = F.lag("_rest", span - 1).over(block.orderBy("_chunk", *time))
    rows = rows.withColumn("_before", before).filter("_own")
    a, b = F.col("_start"), F.when(F.col("_before.chunk") < F.col("_chunk"), F.col("_before"))
    extra = F.coalesce(b["n"], F.lit(0.0))
    n = a["n"] + extra
    apart = F.coalesce(b["pivot"] - a["pivot"] + b["mean"] - a["mean"], F.lit(0.0))
    mean = a["mean"] + apart * extra / n
    squares = a["squares"] + F.coalesce(b["squares"], F.lit(0.0)) + apart * apart * a["n"] * extra / n
    return rows.select(
        *silver.columns,
        (a["pivot"] + mean).alias("rolling_avg_temp"),
        F.when(n > 1, F.sqrt(squares / (n - 1))).alias("rolling_std_temp"),
        (F.col("temperature_celsius") - a["pivot"] - mean).alias("_off_mean"),
    )


def rolling_stats_frame(silver: DataFrame, rules: config.AnomalyRules) -> DataFrame:
    frame = _station_order().rowsBetween(-rules.preceding_rows, Window.currentRow)
    t = F.col("temperature_celsius")
    return silver.withColumns(
        {
            "rolling_avg_temp": F.avg(t).over(frame),
            "rolling_std_temp": F.stddev_samp(t).over(frame),
            "_off_mean": t - F.avg(t).over(frame),
        }
    )


def z_score() -> Column:
    std = F.col("rolling_std_temp")
    return F.when(std > 0, F.col("_off_mean") / std).otherwise(F.lit(0.0))


def anomaly_type(rules: config.AnomalyRules) -> Column:
    z = F.col("temp_z_score")
    return (
        F.when(z > rules.z_threshold, "Unusual Heat")
        .when(z < -rules.z_threshold, "Unusual Cold")
        .when(F.col("wind_speed_mps") > rules.high_wind_above, "High Wind Alert")
        .when(F.col("rain_1h_mm") > rules.heavy_rain_above, "Heavy Rain Alert")
    )


def flag_anomalies(
    silver: DataFrame,
    rules: config.AnomalyRules = config.AnomalyRules(),
    method: str = "blocks",
) -> DataFrame:
    """Every silver row with its rolling baseline, z-score and alert type."""
    if method == "blocks":
        stats = rolling_stats_blocks(silver, rules)
    elif method == "frame":
        stats = rolling_stats_frame(silver, rules)
    else:
        raise ValueError(f"unknown rolling method {method!r}")
    flagged = stats.withColumn("temp_z_score", z_score()).withColumn(
        "anomaly_type", anomaly_type(rules)
    )
    return flagged.withColumn("is_anomaly", F.col("anomaly_type").isNotNull()).select(
        *ANOMALY_COLUMNS
    )


def flagged_only(anomalies: DataFrame) -> DataFrame:
    return anomalies.filter(F.col("is_anomaly")).select(
        "city_name", "event_timestamp", "temperature_celsius", "temp_z_score", "anomaly_type"
    )
