"""DuckDB statements of what each job returns, for cross-checking the Spark jobs.

``layers.sql`` (beside this module) restates the layer chain, landing
objects to gold, as DuckDB common table expressions over a
``landing_files`` view; each statement below selects from those layers.
They are deliberately written in a different style from the Spark jobs
(plain SQL, window frames instead of running sums) so a shared mistake is
unlikely.
"""

from __future__ import annotations

from pathlib import Path

from skyledger.schemas import READING_FIELDS

LAYERS_SQL = (Path(__file__).with_name("layers.sql")).read_text()

_R1 = "(CASE WHEN abs({x}) < 1e17 THEN CAST(ROUND(CAST({x} AS DECIMAL(38,10)), 1) AS DOUBLE) ELSE {x} END)"

SELECTS: dict[str, str] = {
    "bronze_load": "SELECT * FROM bronze",
    "corrupt_file_rejects": "SELECT object_key, size_bytes, landed_at, 'rejected' AS reason FROM rejects",
    "bronze_city_counts": "SELECT city_name, CAST(count(*) AS BIGINT) AS count FROM bronze GROUP BY city_name ORDER BY city_name NULLS FIRST",
    "silver_refresh": "SELECT * FROM silver",
    "dead_letter_rows": "SELECT * FROM dead_letter",
    "dedup_counts": """SELECT (SELECT count(*) FROM bronze) AS rows_before, (SELECT count(*) FROM kept) AS rows_kept,
        (SELECT count(*) FROM bronze) - (SELECT count(*) FROM kept) AS duplicates_removed""",
    "validity_counts": "SELECT CAST(count(*) FILTER (WHERE is_valid) AS BIGINT) AS valid_count, CAST(count(*) FILTER (WHERE NOT is_valid) AS BIGINT) AS invalid_count FROM kept",
    "silver_city_counts": "SELECT city_name, CAST(count(*) AS BIGINT) AS count FROM silver GROUP BY city_name ORDER BY city_name",
    "comfort_counts": "SELECT comfort_level, CAST(count(*) AS BIGINT) AS count FROM silver GROUP BY comfort_level ORDER BY comfort_level",
    "temp_category_counts": "SELECT temp_category, CAST(count(*) AS BIGINT) AS count FROM silver GROUP BY temp_category ORDER BY temp_category",
    "dedup_audit": """SELECT d.source_file, k.source_file AS kept_source_file, d.city_id, d.minute_start,
        (epoch_us(k.event_timestamp) - epoch_us(d.event_timestamp)) / 1000000.0 AS seconds_before_kept
        FROM (SELECT DISTINCT * FROM dropped) d
        JOIN kept k ON k.city_id = d.city_id
          AND date_trunc('minute', k.event_timestamp) IS NOT DISTINCT FROM d.minute_start""",
    "dlq_reason_breakdown": """SELECT city_id, failed_check, CAST(count(*) AS BIGINT) AS row_count FROM (
        SELECT city_id, 'temperature' AS failed_check FROM dead_letter WHERE NOT COALESCE(temperature_celsius BETWEEN -90 AND 60, false)
        UNION ALL SELECT city_id, 'humidity' FROM dead_letter WHERE NOT COALESCE(humidity_pct BETWEEN 0 AND 100, false)
        UNION ALL SELECT city_id, 'pressure' FROM dead_letter WHERE NOT COALESCE(pressure_hpa BETWEEN 870 AND 1084, false)
        UNION ALL SELECT city_id, 'wind' FROM dead_letter WHERE NOT COALESCE(wind_speed_mps >= 0, false)
        UNION ALL SELECT city_id, 'city_name' FROM dead_letter WHERE city_name IS NULL
        UNION ALL SELECT city_id, 'event_timestamp' FROM dead_letter WHERE event_timestamp IS NULL
      ) GROUP BY city_id, failed_check""",
    "gold_hourly": "SELECT * FROM hourly",
    "gold_anomalies": "SELECT * FROM anomalies",
    "gold_snapshot": "SELECT * FROM snapshot",
    "gold_summary": """SELECT (SELECT count(*) FROM hourly) AS hourly_rows, (SELECT count(*) FROM anomalies) AS anomaly_rows,
        (SELECT CAST(count(*) FILTER (WHERE is_anomaly) AS BIGINT) FROM anomalies) AS flagged_rows, (SELECT count(*) FROM snapshot) AS snapshot_cities""",
    "flagged_anomalies": "SELECT city_name, event_timestamp, temperature_celsius, temp_z_score, anomaly_type FROM anomalies WHERE is_anomaly",
    "hourly_sorted": "SELECT * FROM hourly ORDER BY city_name, hour_window, city_id, country",
    "hourly_preview": "SELECT * FROM hourly ORDER BY city_name, hour_window, city_id, country LIMIT 10",
    "current_conditions": "SELECT city_name, temperature_celsius, comfort_level, weather_description, is_daytime FROM snapshot ORDER BY city_name",
    "hottest_cities": "SELECT city_name, temperature_celsius, comfort_level, weather_description FROM snapshot ORDER BY temperature_celsius DESC",
    "hourly_dominant_mode": """SELECT city_id, city_name, country, hour_window,
        arg_max(comfort_level, struct_pack(n := comfort_n, o := -rank_c)) AS mode_comfort,
        arg_max(temp_category, struct_pack(n := cat_n, o := -rank_t)) AS mode_temp_category,
        CAST(sum(1) AS BIGINT) AS reading_count
      FROM (SELECT *, date_trunc('hour', event_timestamp) AS hour_window,
              count(*) OVER (PARTITION BY city_id, city_name, country, date_trunc('hour', event_timestamp), comfort_level) AS comfort_n,
              count(*) OVER (PARTITION BY city_id, city_name, country, date_trunc('hour', event_timestamp), temp_category) AS cat_n,
              dense_rank() OVER (ORDER BY comfort_level) AS rank_c,
              dense_rank() OVER (ORDER BY temp_category) AS rank_t
            FROM silver)
      GROUP BY city_id, city_name, country, hour_window""",
    "hourly_trend": "SELECT city_name, hour_window, avg_temp FROM hourly ORDER BY hour_window",
    "current_temperature": "SELECT city_name, temperature_celsius, temp_category FROM snapshot ORDER BY temperature_celsius DESC",
    "comfort_distribution": "SELECT comfort_level, CAST(count(*) AS BIGINT) AS city_count FROM snapshot GROUP BY comfort_level",
    "live_conditions": f"""SELECT city_name, {_R1.format(x='temperature_celsius')} AS temp_c, humidity_pct AS humidity,
        wind_speed_mps AS wind_mps, wind_direction_label AS wind_dir, weather_description, comfort_level,
        CASE WHEN is_daytime THEN 'Day' ELSE 'Night' END AS time_of_day
      FROM snapshot ORDER BY temperature_celsius DESC""",
    "rainfall_totals": "SELECT city_name, sum(total_rain_mm) AS total_rainfall_mm FROM hourly GROUP BY city_name ORDER BY total_rainfall_mm DESC",
    "widget_live_table": f"""SELECT city_name, temp_c, humidity, wind_mps, wind_dir, weather_description, comfort_level, time_of_day,
        CAST(count(*) AS BIGINT) AS count FROM (
          SELECT city_name, {_R1.format(x='temperature_celsius')} AS temp_c, humidity_pct AS humidity,
            wind_speed_mps AS wind_mps, wind_direction_label AS wind_dir, weather_description, comfort_level,
            CASE WHEN is_daytime THEN 'Day' ELSE 'Night' END AS time_of_day FROM snapshot)
        GROUP BY ALL""",
    "widget_rainfall": """SELECT city_name, total_rainfall_mm, CAST(count(DISTINCT city_name) AS BIGINT) AS count FROM (
          SELECT city_name, sum(total_rain_mm) AS total_rainfall_mm FROM hourly GROUP BY city_name)
        GROUP BY city_name, total_rainfall_mm""",
    "widget_comfort_pie": """SELECT city_count, CAST(count(DISTINCT comfort_level) AS BIGINT) AS count FROM (
          SELECT comfort_level, CAST(count(*) AS BIGINT) AS city_count FROM snapshot GROUP BY comfort_level)
        GROUP BY city_count""",
    "widget_hourly_trend": "SELECT city_name, hour_window, sum(avg_temp) AS sum_avg_temp FROM hourly GROUP BY city_name, hour_window",
    "daily_city_summary": """SELECT city_id, ingest_date, CAST(count(*) AS BIGINT) AS readings, min(temperature_celsius) AS min_temp,
        max(temperature_celsius) AS max_temp, avg(temperature_celsius) AS avg_temp, sum(rain_1h_mm) AS total_rain_mm,
        CAST(count(*) FILTER (WHERE is_anomaly) AS BIGINT) AS anomalies FROM anomalies GROUP BY city_id, ingest_date""",
    "wind_rose": """SELECT city_id, wind_direction_label, CAST(count(*) AS BIGINT) AS readings,
        count(*) / sum(count(*)) OVER (PARTITION BY city_id) AS share FROM silver GROUP BY city_id, wind_direction_label""",
    "rain_episodes": """SELECT city_id, min(event_timestamp) AS start_ts, max(event_timestamp) AS end_ts,
        CAST(count(*) AS BIGINT) AS readings, max(rain_1h_mm) AS max_rain_1h_mm FROM (
          SELECT *, sum(CASE WHEN rain_1h_mm > 0 THEN 0 ELSE 1 END) OVER (PARTITION BY city_id ORDER BY event_timestamp, source_file
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id FROM silver)
        WHERE rain_1h_mm > 0 GROUP BY city_id, run_id""",
    "heat_index_top_readings": """SELECT city_id, CAST(place AS INTEGER) AS place, event_timestamp, heat_index, temperature_celsius, humidity_pct FROM (
          SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY heat_index DESC, event_timestamp, source_file) AS place FROM silver)
        WHERE place <= 3""",
    "city_hourly_temperature_rank": """SELECT city_id, city_name, country, hour_window, avg_temp,
        CAST(rank() OVER (PARTITION BY hour_window ORDER BY avg_temp DESC) AS INTEGER) AS temp_rank FROM hourly""",
    "anomaly_hourly_counts": """SELECT city_id, date_trunc('hour', event_timestamp) AS hour_window, anomaly_type,
        CAST(count(*) AS BIGINT) AS flagged FROM anomalies WHERE is_anomaly GROUP BY ALL""",
    "anomaly_streaks": """SELECT city_id, min(event_timestamp) AS start_ts, max(event_timestamp) AS end_ts,
        CAST(count(*) AS BIGINT) AS readings, CAST(count(DISTINCT anomaly_type) AS BIGINT) AS types FROM (
          SELECT *, sum(CASE WHEN is_anomaly THEN 0 ELSE 1 END) OVER (PARTITION BY city_id ORDER BY event_timestamp, source_file
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id FROM anomalies)
        WHERE is_anomaly GROUP BY city_id, run_id""",
    "day_night_temperature": """SELECT city_id, ingest_date, CAST(count(*) FILTER (WHERE is_daytime) AS BIGINT) AS day_readings,
        CAST(count(*) FILTER (WHERE NOT is_daytime) AS BIGINT) AS night_readings,
        avg(CASE WHEN is_daytime THEN temperature_celsius END) AS day_avg_temp,
        avg(CASE WHEN NOT is_daytime THEN temperature_celsius END) AS night_avg_temp
      FROM silver WHERE is_daytime IS NOT NULL GROUP BY city_id, ingest_date""",
    "station_coverage_gaps": """SELECT city_id, prev_ts AS gap_start, event_timestamp AS gap_end, CAST(m - prev_m - 1 AS BIGINT) AS missing_polls FROM (
          SELECT city_id, event_timestamp, CAST(epoch(date_trunc('minute', event_timestamp)) / 60 AS BIGINT) AS m,
            lag(event_timestamp) OVER w AS prev_ts, lag(CAST(epoch(date_trunc('minute', event_timestamp)) / 60 AS BIGINT)) OVER w AS prev_m
          FROM silver WINDOW w AS (PARTITION BY city_id ORDER BY event_timestamp, source_file))
        WHERE m - prev_m > 1""",
    "snapshot_staleness": """SELECT city_id, max(event_timestamp) AS last_reading,
        CAST(trunc((epoch_us((SELECT max(event_timestamp) FROM silver)) - epoch_us(max(event_timestamp))) / 1000000) AS BIGINT) AS lag_seconds
      FROM silver GROUP BY city_id""",
    "observation_lag": """SELECT city_id, CAST(count(*) AS BIGINT) AS readings,
        avg((epoch_us(event_timestamp) - epoch_us(api_dt)) / 1000000.0) AS avg_lag_seconds,
        max((epoch_us(event_timestamp) - epoch_us(api_dt)) / 1000000.0) AS max_lag_seconds
      FROM silver WHERE api_dt IS NOT NULL GROUP BY city_id""",
    "layer_reconciliation": """SELECT b.city_id, b.n AS bronze_rows, COALESCE(d.n, 0) AS duplicates, COALESCE(s.n, 0) AS silver_rows,
        COALESCE(q.n, 0) AS dead_letter_rows, COALESCE(h.n, 0) AS hourly_readings, COALESCE(a.n, 0) AS anomaly_rows,
        b.n = COALESCE(d.n, 0) + COALESCE(s.n, 0) + COALESCE(q.n, 0) AND COALESCE(h.n, 0) = COALESCE(s.n, 0)
          AND COALESCE(s.n, 0) = COALESCE(a.n, 0) AS balanced
      FROM (SELECT city_id, CAST(count(*) AS BIGINT) n FROM bronze GROUP BY 1) b
      LEFT JOIN (SELECT city_id, CAST(count(DISTINCT source_file) AS BIGINT) n FROM dropped GROUP BY 1) d USING (city_id)
      LEFT JOIN (SELECT city_id, CAST(count(*) AS BIGINT) n FROM silver GROUP BY 1) s USING (city_id)
      LEFT JOIN (SELECT city_id, CAST(count(*) AS BIGINT) n FROM dead_letter GROUP BY 1) q USING (city_id)
      LEFT JOIN (SELECT city_id, CAST(sum(reading_count) AS BIGINT) n FROM hourly GROUP BY 1) h USING (city_id)
      LEFT JOIN (SELECT city_id, CAST(count(*) AS BIGINT) n FROM anomalies GROUP BY 1) a USING (city_id)""",
    "data_quality_report": """SELECT b.ingest_date, b.n AS bronze_rows, COALESCE(d.n, 0) AS duplicates, COALESCE(q.n, 0) AS invalid_rows,
        COALESCE(s.n, 0) AS silver_rows, COALESCE(s.st, 0) AS stations
      FROM (SELECT ingest_date, CAST(count(*) AS BIGINT) n FROM bronze GROUP BY 1) b
      LEFT JOIN (SELECT CAST(minute_start AS DATE) AS ingest_date, CAST(count(DISTINCT source_file) AS BIGINT) n FROM dropped GROUP BY 1) d
        ON b.ingest_date IS NOT DISTINCT FROM d.ingest_date
      LEFT JOIN (SELECT ingest_date, CAST(count(*) AS BIGINT) n FROM dead_letter GROUP BY 1) q ON b.ingest_date IS NOT DISTINCT FROM q.ingest_date
      LEFT JOIN (SELECT ingest_date, CAST(count(*) AS BIGINT) n, CAST(count(DISTINCT city_id) AS BIGINT) st FROM silver GROUP BY 1) s
        ON b.ingest_date IS NOT DISTINCT FROM s.ingest_date""",
    "landing_folder_stats": """SELECT regexp_extract(object_key, '^(.*)/[^/]*$', 1) AS folder, CAST(count(*) AS BIGINT) AS objects,
        CAST(sum(size_bytes) AS BIGINT) AS total_bytes, min(landed_at) AS min_landed, max(landed_at) AS max_landed
      FROM (SELECT DISTINCT object_key, size_bytes, landed_at FROM objects) GROUP BY 1""",
    "late_arrival_report": """SELECT CAST(event_timestamp AS DATE) AS ingest_date, CAST(count(*) AS BIGINT) AS readings,
        CAST(count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(event_timestamp) > 3600000000) AS BIGINT) AS late_readings,
        CAST(count(*) FILTER (WHERE NOT COALESCE(TRY_CAST(regexp_extract(object_key, 'date=(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) = CAST(event_timestamp AS DATE), false)) AS BIGINT) AS other_day_readings,
        CAST(max(trunc((epoch_us(landed_at) - epoch_us(event_timestamp)) / 1000000)) AS BIGINT) AS max_lateness_seconds
      FROM (SELECT DISTINCT object_key, landed_at, event_timestamp FROM parsed WHERE NOT rejected AND event_timestamp IS NOT NULL)
      GROUP BY 1""",
}

def _coercion_select() -> str:
    parts = []
    for name, kind in READING_FIELDS:
        t = f"json_type(doc, '$.{name}')"
        v = f"json_extract_string(doc, '$.{name}')"
        checks = [("missing", f"{t} IS NULL"), ("null", f"{t} = 'NULL'"), ("empty", f"{t} = 'VARCHAR' AND {v} = ''")]
        if kind in ("double", "int"):
            num = f"TRY_CAST({v} AS DOUBLE)"
            checks.append(("numeric_text", f"{t} = 'VARCHAR' AND {v} <> '' AND {num} IS NOT NULL"))
            checks.append(("nan", f"isnan({num})"))
            if kind == "int":
                checks.append(("fraction_truncated", f"NOT isnan({num}) AND {num} <> floor({num})"))
        for label, cond in checks:
            parts.append(
                f"SELECT '{name}' AS field, '{label}' AS kind, object_key FROM accepted WHERE COALESCE({cond}, false)"
            )
    return (
        "accepted AS (SELECT DISTINCT object_key, doc FROM parsed WHERE NOT rejected)\n"
        "SELECT field, kind, CAST(count(DISTINCT object_key) AS BIGINT) AS objects FROM (\n  "
        + "\n  UNION ALL ".join(parts)
        + "\n) GROUP BY field, kind"
    )


_KNOWN_KEYS = ", ".join(f"'{n}'" for n, _ in READING_FIELDS) + ", 'source_file'"

SELECTS["unknown_field_report"] = f"""SELECT field, CAST(count(DISTINCT object_key) AS BIGINT) AS objects FROM (
      SELECT object_key, unnest(json_keys(doc)) AS field FROM parsed WHERE NOT rejected)
    WHERE field NOT IN ({_KNOWN_KEYS}) GROUP BY field"""

SELECTS["full_refresh"] = """SELECT * FROM (VALUES
    ('bronze', (SELECT count(*) FROM bronze)), ('rejects', (SELECT count(*) FROM rejects)),
    ('silver', (SELECT count(*) FROM silver)), ('dead_letter', (SELECT count(*) FROM dead_letter)),
    ('hourly', (SELECT count(*) FROM hourly)), ('anomalies', (SELECT count(*) FROM anomalies)),
    ('snapshot', (SELECT count(*) FROM snapshot))) AS t(layer, row_count)"""

SELECTS["catalog_publish"] = """SELECT * FROM (VALUES
    ('hourly', (SELECT count(*) FROM hourly)), ('anomalies', (SELECT count(*) FROM anomalies)),
    ('snapshot', (SELECT count(*) FROM snapshot))) AS t(table_name, row_count)"""

SELECTS["stream_anomaly_alerts"] = """SELECT city_id, source_file, event_timestamp, temperature_celsius, temp_z_score, anomaly_type
    FROM anomalies WHERE is_anomaly"""

SELECTS["station_daily_extremes"] = """SELECT city_id, ingest_date, max(temperature_celsius) AS max_temp,
      arg_max(event_timestamp, struct_pack(t := temperature_celsius, e := -epoch_us(event_timestamp))) AS max_temp_at,
      min(temperature_celsius) AS min_temp,
      arg_min(event_timestamp, struct_pack(t := temperature_celsius, e := epoch_us(event_timestamp))) AS min_temp_at,
      CAST(count(*) AS BIGINT) AS readings
    FROM silver GROUP BY city_id, ingest_date"""

SELECTS["country_hourly_rollup"] = """SELECT country, date_trunc('hour', event_timestamp) AS hour_window,
      CAST(count(*) AS BIGINT) AS readings, CAST(count(DISTINCT city_id) AS BIGINT) AS stations,
      avg(temperature_celsius) AS avg_temp, min(temperature_celsius) AS min_temp,
      max(temperature_celsius) AS max_temp, sum(rain_1h_mm) AS total_rain_mm
    FROM silver GROUP BY 1, 2"""

# Same statement as another job whose final table it must equal.
SAME_AS = {
    "stream_ingest": "bronze_load",
    "late_arrival_refresh": "gold_anomalies",
    "stream_silver": "silver_refresh",
    "stream_hourly_rollup": "gold_hourly",
    "stream_latest_snapshot": "gold_snapshot",
    "stream_dead_letter": "dead_letter_rows",
}

# Jobs over the provider responses and the registry, not the landing layers.
STANDALONE: dict[str, str] = {
    "poll_success_rate": """SELECT station_id, CAST(timezone('UTC', requested_at) AS DATE) AS request_date, CAST(count(*) AS BIGINT) AS requests,
        CAST(count(*) FILTER (WHERE http_status = 200) AS BIGINT) AS ok, CAST(count(*) FILTER (WHERE http_status IS NULL) AS BIGINT) AS timeouts,
        CAST(count(*) FILTER (WHERE http_status = 429) AS BIGINT) AS rate_limited, CAST(count(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS BIGINT) AS server_errors,
        CAST(count(*) FILTER (WHERE http_status IS NOT NULL AND http_status <> 200 AND http_status <> 429 AND NOT http_status BETWEEN 500 AND 599) AS BIGINT) AS other_errors,
        count(*) FILTER (WHERE http_status = 200) / count(*) AS ok_ratio
      FROM api_responses GROUP BY 1, 2""",
    "station_lookup_misses": """SELECT station_id, CAST(count(*) AS BIGINT) AS requests, timezone('UTC', min(requested_at)) AS first_requested,
        timezone('UTC', max(requested_at)) AS last_requested
      FROM api_responses WHERE station_id NOT IN (SELECT station_id FROM stations) GROUP BY station_id""",
    "duplicate_station_names": """SELECT station_name, CAST(count(*) AS BIGINT) AS stations, min(station_id) AS min_station_id,
        max(station_id) AS max_station_id FROM stations GROUP BY station_name HAVING count(*) > 1""",
}


_PAYLOAD = {
    "lat": "$.coord.lat", "lon": "$.coord.lon", "temp": "$.main.temp", "feels_like": "$.main.feels_like",
    "temp_min": "$.main.temp_min", "temp_max": "$.main.temp_max", "humidity": "$.main.humidity",
    "pressure": "$.main.pressure", "speed": "$.wind.speed", "clouds": "$.clouds.all",
    "country": "$.sys.country", "sunrise": "$.sys.sunrise", "sunset": "$.sys.sunset", "dt": "$.dt",
}

STANDALONE["poll_to_landing"] = """WITH r AS (
    SELECT request_id, station_id, timezone('UTC', requested_at) AS requested_at, http_status,
      CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS doc
    FROM api_responses
  ),
  p AS (
    SELECT r.*, s.station_name, """ + ", ".join(
    f"json_extract(doc, '{path}') AS j_{k}" for k, path in _PAYLOAD.items()
) + """, json_extract(doc, '$.weather[0]') AS w0, json_extract(doc, '$.visibility') AS j_vis,
      json_extract(doc, '$.wind.deg') AS j_deg, json_extract(doc, '$.wind.gust') AS j_gust,
      json_extract(doc, '$.rain.1h') AS j_rain, json_extract(doc, '$.snow.1h') AS j_snow
    FROM r JOIN stations s USING (station_id)
    WHERE doc IS NOT NULL
  )
  SELECT request_id AS ingestion_id, station_id AS city_id, station_name AS city_name,
    json_extract_string(j_country, '$') AS country,
    CAST(j_lat AS DOUBLE) AS latitude, CAST(j_lon AS DOUBLE) AS longitude,
    CAST(j_temp AS DOUBLE) AS temperature_celsius, CAST(j_feels_like AS DOUBLE) AS feels_like_celsius,
    CAST(j_temp_min AS DOUBLE) AS temp_min, CAST(j_temp_max AS DOUBLE) AS temp_max,
    CAST(trunc(CAST(j_humidity AS DOUBLE)) AS INTEGER) AS humidity_pct,
    CAST(trunc(CAST(j_pressure AS DOUBLE)) AS INTEGER) AS pressure_hpa,
    CAST(trunc(COALESCE(CAST(j_vis AS DOUBLE), 0)) AS INTEGER) AS visibility_meters,
    CAST(trunc(CAST(j_clouds AS DOUBLE)) AS INTEGER) AS cloud_cover_pct,
    CAST(j_speed AS DOUBLE) AS wind_speed_mps,
    CAST(trunc(COALESCE(CAST(j_deg AS DOUBLE), 0)) AS INTEGER) AS wind_direction_deg,
    COALESCE(CAST(j_gust AS DOUBLE), 0.0) AS wind_gust_mps,
    COALESCE(CAST(j_rain AS DOUBLE), 0.0) AS rain_1h_mm, COALESCE(CAST(j_snow AS DOUBLE), 0.0) AS snow_1h_mm,
    json_extract_string(w0, '$.main') AS weather_main, json_extract_string(w0, '$.description') AS weather_description,
    json_extract_string(w0, '$.icon') AS weather_icon,
    timezone('UTC', to_timestamp(CAST(j_sunrise AS BIGINT))) AS sunrise_utc,
    timezone('UTC', to_timestamp(CAST(j_sunset AS BIGINT))) AS sunset_utc,
    requested_at AS event_timestamp, timezone('UTC', to_timestamp(CAST(j_dt AS BIGINT))) AS api_dt
  FROM p
  WHERE """ + " AND ".join(f"j_{k} IS NOT NULL AND json_type(j_{k}) <> 'NULL'" for k in _PAYLOAD) + """
    AND w0 IS NOT NULL"""

STANDALONE["catalog_tables"] = "SELECT * FROM (VALUES ('anomalies'), ('hourly'), ('snapshot')) AS t(table_name)"


def statement(name: str) -> str:
    """The complete DuckDB statement for one job."""
    name = SAME_AS.get(name, name)
    if name in STANDALONE:
        return STANDALONE[name]
    if name == "coercion_report":
        return LAYERS_SQL.rstrip() + ",\n" + _coercion_select()
    return LAYERS_SQL + SELECTS[name]


# Jobs whose statement leaves out a free-text column are compared on the
# remaining columns in the tests only.
FREE_TEXT = {"corrupt_file_rejects"}


def names() -> list[str]:
    return sorted(set(SELECTS) | set(STANDALONE) | {"coercion_report"} | set(SAME_AS))
