"""skyledger: a Spark-native pipeline for weather-station telemetry.

Raw provider responses are flattened into reading records and landed as JSON
objects; the landing folder is loaded into a typed bronze table, deduplicated
per station and minute, validated against physical ranges and enriched into
silver (with a dead-letter table for rejects), and rolled up into gold tables:
hourly aggregates, rolling z-score anomaly flags and a latest-reading
snapshot.  Dashboard datasets and operational reports read the gold layer.

Every step is a DataFrame transformation built from Spark's built-in
expressions, so Catalyst can prune columns, push filters into the scans and
run the whole plan in generated code.
"""

__version__ = "0.1.0"
