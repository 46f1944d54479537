-- DuckDB statement of the layer chain, used to cross-check the Spark jobs.
-- Input view: landing_files(object_key, body, size_bytes, landed_at).
WITH objects AS (
  SELECT object_key, body, size_bytes, timezone('UTC', landed_at) AS landed_at,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS doc
  FROM landing_files
),
parsed AS (
  SELECT object_key, size_bytes, landed_at, body, doc,
    COALESCE(json_extract_string(doc, '$.ingestion_id'), '') AS ingestion_id,
    COALESCE(json_extract_string(doc, '$.city_id'), '') AS city_id,
    NULLIF(COALESCE(json_extract_string(doc, '$.city_name'), ''), '') AS city_name,
    COALESCE(json_extract_string(doc, '$.country'), '') AS country,
    CASE WHEN json_extract_string(doc, '$.latitude') IS NULL OR json_extract_string(doc, '$.latitude') = '' THEN 0.0 ELSE TRY_CAST(json_extract_string(doc, '$.latitude') AS DOUBLE) END AS latitude,
    CASE WHEN json_extract_string(doc, '$.longitude') IS NULL OR json_extract_string(doc, '$.longitude') = '' THEN 0.0 ELSE TRY_CAST(json_extract_string(doc, '$.longitude') AS DOUBLE) END AS longitude,
    CASE WHEN json_extract_string(doc, '$.temperature_celsius') IS NULL OR json_extract_string(doc, '$.temperature_celsius') = '' THEN 0.0 ELSE TRY_CAST(json_extract_string(doc, '$.temperature_celsius') AS DOUBLE) END AS temperature_celsius,
    CASE WHEN json_extract_string(doc, '$.feels_like_celsius') IS NULL OR json_extract_string(doc, '$.feels_like_celsius') = '' THEN 0.0 ELSE TRY_CAST(json_extract_string(doc, '$.feels_like_celsius') AS DOUBLE) END AS feels_like_celsius,
    CASE WHEN json_extract_string(doc, '$.temp_min') IS NULL OR json_extract_string(doc, '$.temp_min') = '' THEN 0.0 ELSE TRY_CAST(json_extract_string(doc, '$.temp_min') AS DOUBLE) END AS temp_min,
    CASE WHEN json_extract_string(doc, '$.temp_max') IS NULL OR json_extract_string(doc, '$.temp_max') = '' THEN 0.0 ELSE TRY_CAST(json_extract_string(doc, '$.temp_max') AS DOUBLE) END AS temp_max,
    CASE WHEN json_extract_string(doc, '$.humidity_pct') IS NULL OR json_extract_string(doc, '$.humidity_pct') = '' THEN 0 ELSE TRY_CAST(TRUNC(TRY_CAST(json_extract_string(doc, '$.humidity_pct') AS DOUBLE)) AS INTEGER) END AS humidity_pct,
    CASE WHEN json_extract_string(doc, '$.pressure_hpa') IS NULL OR json_extract_string(doc, '$.pressure_hpa') = '' THEN 0 ELSE TRY_CAST(TRUNC(TRY_CAST(json_extract_string(doc, '$.pressure_hpa') AS DOUBLE)) AS INTEGER) END AS pressure_hpa,
    CASE WHEN json_extract_string(doc, '$.visibility_meters') IS NULL OR json_extract_string(doc, '$.visibility_meters') = '' THEN 0 ELSE TRY_CAST(TRUNC(TRY_CAST(json_extract_string(doc, '$.visibility_meters') AS DOUBLE)) AS INTEGER) END AS visibility_meters,
    CASE WHEN json_extract_string(doc, '$.cloud_cover_pct') IS NULL OR json_extract_string(doc, '$.cloud_cover_pct') = '' THEN 0 ELSE TRY_CAST(TRUNC(TRY_CAST(json_extract_string(doc, '$.cloud_cover_pct') AS DOUBLE)) AS INTEGER) END AS cloud_cover_pct,
    CASE WHEN json_extract_string(doc, '$.wind_speed_mps') IS NULL OR json_extract_string(doc, '$.wind_speed_mps') = '' THEN 0.0 ELSE TRY_CAST(json_extract_string(doc, '$.wind_speed_mps') AS DOUBLE) END AS wind_speed_mps,
    CASE WHEN json_extract_string(doc, '$.wind_direction_deg') IS NULL OR json_extract_string(doc, '$.wind_direction_deg') = '' THEN 0 ELSE TRY_CAST(TRUNC(TRY_CAST(json_extract_string(doc, '$.wind_direction_deg') AS DOUBLE)) AS INTEGER) END AS wind_direction_deg,
    CASE WHEN json_extract_string(doc, '$.wind_gust_mps') IS NULL OR json_extract_string(doc, '$.wind_gust_mps') = '' THEN 0.0 ELSE TRY_CAST(json_extract_string(doc, '$.wind_gust_mps') AS DOUBLE) END AS wind_gust_mps,
    CASE WHEN json_extract_string(doc, '$.rain_1h_mm') IS NULL OR json_extract_string(doc, '$.rain_1h_mm') = '' THEN 0.0 ELSE TRY_CAST(json_extract_string(doc, '$.rain_1h_mm') AS DOUBLE) END AS rain_1h_mm,
    CASE WHEN json_extract_string(doc, '$.snow_1h_mm') IS NULL OR json_extract_string(doc, '$.snow_1h_mm') = '' THEN 0.0 ELSE TRY_CAST(json_extract_string(doc, '$.snow_1h_mm') AS DOUBLE) END AS snow_1h_mm,
    COALESCE(json_extract_string(doc, '$.weather_main'), '') AS weather_main,
    COALESCE(json_extract_string(doc, '$.weather_description'), '') AS weather_description,
    COALESCE(json_extract_string(doc, '$.weather_icon'), '') AS weather_icon,
    CASE WHEN json_extract_string(doc, '$.sunrise_utc') IS NULL OR json_extract_string(doc, '$.sunrise_utc') = '' THEN NULL ELSE timezone('UTC', CASE WHEN regexp_matches(json_extract_string(doc, '$.sunrise_utc'), '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN TRY_CAST(json_extract_string(doc, '$.sunrise_utc') AS TIMESTAMPTZ) ELSE TRY_CAST(json_extract_string(doc, '$.sunrise_utc') || '+00:00' AS TIMESTAMPTZ) END) END AS sunrise_utc,
    CASE WHEN json_extract_string(doc, '$.sunset_utc') IS NULL OR json_extract_string(doc, '$.sunset_utc') = '' THEN NULL ELSE timezone('UTC', CASE WHEN regexp_matches(json_extract_string(doc, '$.sunset_utc'), '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN TRY_CAST(json_extract_string(doc, '$.sunset_utc') AS TIMESTAMPTZ) ELSE TRY_CAST(json_extract_string(doc, '$.sunset_utc') || '+00:00' AS TIMESTAMPTZ) END) END AS sunset_utc,
    CASE WHEN json_extract_string(doc, '$.event_timestamp') IS NULL OR json_extract_string(doc, '$.event_timestamp') = '' THEN NULL ELSE timezone('UTC', CASE WHEN regexp_matches(json_extract_string(doc, '$.event_timestamp'), '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN TRY_CAST(json_extract_string(doc, '$.event_timestamp') AS TIMESTAMPTZ) ELSE TRY_CAST(json_extract_string(doc, '$.event_timestamp') || '+00:00' AS TIMESTAMPTZ) END) END AS event_timestamp,
    CASE WHEN json_extract_string(doc, '$.api_dt') IS NULL OR json_extract_string(doc, '$.api_dt') = '' THEN NULL ELSE timezone('UTC', CASE WHEN regexp_matches(json_extract_string(doc, '$.api_dt'), '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN TRY_CAST(json_extract_string(doc, '$.api_dt') AS TIMESTAMPTZ) ELSE TRY_CAST(json_extract_string(doc, '$.api_dt') || '+00:00' AS TIMESTAMPTZ) END) END AS api_dt,
    object_key AS source_file,
    NOT is_object OR (json_extract_string(doc, '$.latitude') IS NOT NULL AND json_extract_string(doc, '$.latitude') <> '' AND TRY_CAST(json_extract_string(doc, '$.latitude') AS DOUBLE) IS NULL)
      OR (json_extract_string(doc, '$.longitude') IS NOT NULL AND json_extract_string(doc, '$.longitude') <> '' AND TRY_CAST(json_extract_string(doc, '$.longitude') AS DOUBLE) IS NULL)
      OR (json_extract_string(doc, '$.temperature_celsius') IS NOT NULL AND json_extract_string(doc, '$.temperature_celsius') <> '' AND TRY_CAST(json_extract_string(doc, '$.temperature_celsius') AS DOUBLE) IS NULL)
      OR (json_extract_string(doc, '$.feels_like_celsius') IS NOT NULL AND json_extract_string(doc, '$.feels_like_celsius') <> '' AND TRY_CAST(json_extract_string(doc, '$.feels_like_celsius') AS DOUBLE) IS NULL)
      OR (json_extract_string(doc, '$.temp_min') IS NOT NULL AND json_extract_string(doc, '$.temp_min') <> '' AND TRY_CAST(json_extract_string(doc, '$.temp_min') AS DOUBLE) IS NULL)
      OR (json_extract_string(doc, '$.temp_max') IS NOT NULL AND json_extract_string(doc, '$.temp_max') <> '' AND TRY_CAST(json_extract_string(doc, '$.temp_max') AS DOUBLE) IS NULL)
      OR (json_extract_string(doc, '$.humidity_pct') IS NOT NULL AND json_extract_string(doc, '$.humidity_pct') <> '' AND TRY_CAST(TRUNC(TRY_CAST(json_extract_string(doc, '$.humidity_pct') AS DOUBLE)) AS INTEGER) IS NULL)
      OR (json_extract_string(doc, '$.pressure_hpa') IS NOT NULL AND json_extract_string(doc, '$.pressure_hpa') <> '' AND TRY_CAST(TRUNC(TRY_CAST(json_extract_string(doc, '$.pressure_hpa') AS DOUBLE)) AS INTEGER) IS NULL)
      OR (json_extract_string(doc, '$.visibility_meters') IS NOT NULL AND json_extract_string(doc, '$.visibility_meters') <> '' AND TRY_CAST(TRUNC(TRY_CAST(json_extract_string(doc, '$.visibility_meters') AS DOUBLE)) AS INTEGER) IS NULL)
      OR (json_extract_string(doc, '$.cloud_cover_pct') IS NOT NULL AND json_extract_string(doc, '$.cloud_cover_pct') <> '' AND TRY_CAST(TRUNC(TRY_CAST(json_extract_string(doc, '$.cloud_cover_pct') AS DOUBLE)) AS INTEGER) IS NULL)
      OR (json_extract_string(doc, '$.wind_speed_mps') IS NOT NULL AND json_extract_string(doc, '$.wind_speed_mps') <> '' AND TRY_CAST(json_extract_string(doc, '$.wind_speed_mps') AS DOUBLE) IS NULL)
      OR (json_extract_string(doc, '$.wind_direction_deg') IS NOT NULL AND json_extract_string(doc, '$.wind_direction_deg') <> '' AND TRY_CAST(TRUNC(TRY_CAST(json_extract_string(doc, '$.wind_direction_deg') AS DOUBLE)) AS INTEGER) IS NULL)
      OR (json_extract_string(doc, '$.wind_gust_mps') IS NOT NULL AND json_extract_string(doc, '$.wind_gust_mps') <> '' AND TRY_CAST(json_extract_string(doc, '$.wind_gust_mps') AS DOUBLE) IS NULL)
      OR (json_extract_string(doc, '$.rain_1h_mm') IS NOT NULL AND json_extract_string(doc, '$.rain_1h_mm') <> '' AND TRY_CAST(json_extract_string(doc, '$.rain_1h_mm') AS DOUBLE) IS NULL)
      OR (json_extract_string(doc, '$.snow_1h_mm') IS NOT NULL AND json_extract_string(doc, '$.snow_1h_mm') <> '' AND TRY_CAST(json_extract_string(doc, '$.snow_1h_mm') AS DOUBLE) IS NULL) AS rejected
  FROM objects
),
rejects AS (
  SELECT DISTINCT object_key, size_bytes, landed_at FROM parsed WHERE rejected
),
bronze AS (
  SELECT DISTINCT ingestion_id, city_id, city_name, country, latitude, longitude, temperature_celsius, feels_like_celsius, temp_min, temp_max, humidity_pct, pressure_hpa, visibility_meters, cloud_cover_pct, wind_speed_mps, wind_direction_deg, wind_gust_mps, rain_1h_mm, snow_1h_mm, weather_main, weather_description, weather_icon, sunrise_utc, sunset_utc, event_timestamp, api_dt, source_file,
         CAST(event_timestamp AS DATE) AS ingest_date, CAST(hour(event_timestamp) AS INTEGER) AS ingest_hour
  FROM parsed WHERE NOT rejected
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city_id, date_trunc('minute', event_timestamp)
            ORDER BY event_timestamp DESC NULLS LAST, ingestion_id DESC, source_file DESC) AS dedup_rank
  FROM bronze
),
kept AS (
  SELECT * EXCLUDE (dedup_rank),
    COALESCE(temperature_celsius BETWEEN -90 AND 60 AND humidity_pct BETWEEN 0 AND 100
             AND pressure_hpa BETWEEN 870 AND 1084 AND wind_speed_mps >= 0
             AND city_name IS NOT NULL AND event_timestamp IS NOT NULL, false) AS is_valid,
    CASE WHEN temperature_celsius >= 27 AND humidity_pct >= 40
         THEN temperature_celsius + 0.33 * humidity_pct / 100 - 4 ELSE temperature_celsius END AS heat_index,
    CASE WHEN wind_direction_deg BETWEEN 0 AND 45 THEN 'N'
         WHEN wind_direction_deg > 45 AND wind_direction_deg <= 90 THEN 'NE'
         WHEN wind_direction_deg > 90 AND wind_direction_deg <= 135 THEN 'E'
         WHEN wind_direction_deg > 135 AND wind_direction_deg <= 180 THEN 'SE'
         WHEN wind_direction_deg > 180 AND wind_direction_deg <= 225 THEN 'S'
         WHEN wind_direction_deg > 225 AND wind_direction_deg <= 270 THEN 'SW'
         WHEN wind_direction_deg > 270 AND wind_direction_deg <= 315 THEN 'W'
         ELSE 'NW' END AS wind_direction_label,
    event_timestamp BETWEEN sunrise_utc AND sunset_utc AS is_daytime,
    CASE WHEN temperature_celsius BETWEEN 18 AND 26 AND humidity_pct BETWEEN 30 AND 60 AND wind_speed_mps < 5 THEN 'Comfortable'
         WHEN temperature_celsius > 35 THEN 'Extreme Heat'
         WHEN temperature_celsius < 0 THEN 'Freezing'
         WHEN humidity_pct > 80 THEN 'Very Humid'
         ELSE 'Moderate' END AS comfort_level,
    CASE WHEN temperature_celsius < 0 THEN 'Freezing'
         WHEN temperature_celsius <= 10 THEN 'Cold'
         WHEN temperature_celsius <= 20 THEN 'Cool'
         WHEN temperature_celsius <= 30 THEN 'Warm'
         WHEN temperature_celsius <= 40 THEN 'Hot'
         ELSE 'Extreme' END AS temp_category
  FROM ranked WHERE dedup_rank = 1
),
dropped AS (
  SELECT source_file, city_id, date_trunc('minute', event_timestamp) AS minute_start, event_timestamp
  FROM ranked WHERE dedup_rank > 1
),
silver AS (
  SELECT * EXCLUDE (is_valid) FROM kept WHERE is_valid
),
dead_letter AS (
  SELECT * FROM kept WHERE NOT is_valid
),
hourly AS (
  SELECT city_id, city_name, country, date_trunc('hour', event_timestamp) AS hour_window,
    (CASE WHEN abs(avg(temperature_celsius)) < 1e17 THEN CAST(ROUND(CAST(avg(temperature_celsius) AS DECIMAL(38,10)), 2) AS DOUBLE) ELSE avg(temperature_celsius) END) AS avg_temp,
    (CASE WHEN abs(max(temperature_celsius)) < 1e17 THEN CAST(ROUND(CAST(max(temperature_celsius) AS DECIMAL(38,10)), 2) AS DOUBLE) ELSE max(temperature_celsius) END) AS max_temp,
    (CASE WHEN abs(min(temperature_celsius)) < 1e17 THEN CAST(ROUND(CAST(min(temperature_celsius) AS DECIMAL(38,10)), 2) AS DOUBLE) ELSE min(temperature_celsius) END) AS min_temp,
    (CASE WHEN abs(avg(feels_like_celsius)) < 1e17 THEN CAST(ROUND(CAST(avg(feels_like_celsius) AS DECIMAL(38,10)), 2) AS DOUBLE) ELSE avg(feels_like_celsius) END) AS avg_feels_like,
    (CASE WHEN abs(avg(humidity_pct)) < 1e17 THEN CAST(ROUND(CAST(avg(humidity_pct) AS DECIMAL(38,10)), 2) AS DOUBLE) ELSE avg(humidity_pct) END) AS avg_humidity,
    (CASE WHEN abs(avg(wind_speed_mps)) < 1e17 THEN CAST(ROUND(CAST(avg(wind_speed_mps) AS DECIMAL(38,10)), 2) AS DOUBLE) ELSE avg(wind_speed_mps) END) AS avg_wind_speed,
    (CASE WHEN abs(max(wind_gust_mps)) < 1e17 THEN CAST(ROUND(CAST(max(wind_gust_mps) AS DECIMAL(38,10)), 2) AS DOUBLE) ELSE max(wind_gust_mps) END) AS max_gust,
    (CASE WHEN abs(avg(pressure_hpa)) < 1e17 THEN CAST(ROUND(CAST(avg(pressure_hpa) AS DECIMAL(38,10)), 2) AS DOUBLE) ELSE avg(pressure_hpa) END) AS avg_pressure,
    (CASE WHEN abs(sum(rain_1h_mm)) < 1e17 THEN CAST(ROUND(CAST(sum(rain_1h_mm) AS DECIMAL(38,10)), 2) AS DOUBLE) ELSE sum(rain_1h_mm) END) AS total_rain_mm,
    (CASE WHEN abs(sum(snow_1h_mm)) < 1e17 THEN CAST(ROUND(CAST(sum(snow_1h_mm) AS DECIMAL(38,10)), 2) AS DOUBLE) ELSE sum(snow_1h_mm) END) AS total_snow_mm,
    (CASE WHEN abs(avg(cloud_cover_pct)) < 1e17 THEN CAST(ROUND(CAST(avg(cloud_cover_pct) AS DECIMAL(38,10)), 2) AS DOUBLE) ELSE avg(cloud_cover_pct) END) AS avg_cloud_cover,
    (CASE WHEN abs(avg(heat_index)) < 1e17 THEN CAST(ROUND(CAST(avg(heat_index) AS DECIMAL(38,10)), 2) AS DOUBLE) ELSE avg(heat_index) END) AS avg_heat_index,
    arg_min(comfort_level, event_timestamp) AS dominant_comfort,
    arg_min(temp_category, event_timestamp) AS dominant_temp_category,
    CAST(count(*) AS BIGINT) AS reading_count
  FROM silver
  GROUP BY city_id, city_name, country, date_trunc('hour', event_timestamp)
),
rolling AS (
  SELECT *,
    avg(temperature_celsius) OVER w AS rolling_avg_temp,
    stddev_samp(temperature_celsius) OVER w AS rolling_std_temp
  FROM silver
  WINDOW w AS (PARTITION BY city_id ORDER BY event_timestamp, source_file ROWS BETWEEN 1440 PRECEDING AND CURRENT ROW)
),
scored AS (
  SELECT *, CASE WHEN rolling_std_temp > 0 THEN (temperature_celsius - rolling_avg_temp) / rolling_std_temp ELSE 0.0 END AS temp_z_score
  FROM rolling
),
anomalies AS (
  SELECT *, anomaly_type IS NOT NULL AS is_anomaly FROM (
    SELECT *, CASE WHEN temp_z_score > 2.5 THEN 'Unusual Heat'
                   WHEN temp_z_score < -2.5 THEN 'Unusual Cold'
                   WHEN wind_speed_mps > 20 THEN 'High Wind Alert'
                   WHEN rain_1h_mm > 50 THEN 'Heavy Rain Alert' END AS anomaly_type
    FROM scored)
),
latest AS (
  SELECT * EXCLUDE (latest_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY event_timestamp DESC, source_file DESC) AS latest_rank
    FROM silver) WHERE latest_rank = 1
),
snapshot AS (
  SELECT city_name, country, latitude, longitude, temperature_celsius, feels_like_celsius, humidity_pct,
         pressure_hpa, wind_speed_mps, wind_direction_label, weather_main, weather_description, rain_1h_mm,
         comfort_level, temp_category, heat_index, is_daytime, event_timestamp
  FROM latest
)
