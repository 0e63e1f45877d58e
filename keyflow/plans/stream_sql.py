"""Reference SQL (DuckDB dialect) for the continuous jobs of :mod:`keyflow.plans.stream_jobs`.

A finished stream's output equals a batch computation over the whole input,
so each statement states that result directly.
"""

from keyflow.plans.line_sql import TAGGED_LINES, java_text
from keyflow.plans.reading_sql import CLASSIFIED_READINGS, DISTINCT_READINGS, USABLE

STREAM_JUMP_ALERTS_SQL = (
    DISTINCT_READINGS
    + f""",
p AS (SELECT seq, sensor_id, temperature,
             lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS previous_temperature
      FROM d WHERE {USABLE})
SELECT seq, sensor_id, previous_temperature, temperature FROM p
WHERE previous_temperature IS NOT NULL
  AND NOT isnan(abs(temperature - previous_temperature))
  AND abs(temperature - previous_temperature) >= 10.0"""
)

ALERT_TOPIC_PUBLISH_SQL = (
    "WITH a AS ("
    + STREAM_JUMP_ALERTS_SQL
    + ")\nSELECT seq, '(' || sensor_id || ',' || "
    + java_text("previous_temperature")
    + " || ',' || "
    + java_text("temperature")
    + " || ')' AS value FROM a"
)

STREAM_ROLLING_MAX_SQL = (
    DISTINCT_READINGS
    + f"""
SELECT seq, sensor_id, first_value(ts_s) OVER (PARTITION BY sensor_id ORDER BY seq) AS ts_s,
       max(temperature) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature
FROM d WHERE {USABLE}"""
)

STREAM_ROLLING_REDUCE_SQL = (
    DISTINCT_READINGS
    + f"""
SELECT seq, sensor_id, ts_s,
       max(temperature) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature
FROM d WHERE {USABLE}"""
)

STREAM_KEYED_COUNT_SQL = (
    DISTINCT_READINGS
    + "\nSELECT seq, sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS count FROM d"
)

STREAM_RECORD_COUNT_SQL = DISTINCT_READINGS + "\nSELECT seq, row_number() OVER (ORDER BY seq) AS count FROM d"

STREAM_COUNT_WINDOW_AVG_SQL = (
    DISTINCT_READINGS
    + f""",
n AS (SELECT seq, sensor_id,
             row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS n,
             avg(temperature) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS a
      FROM d WHERE {USABLE})
SELECT sensor_id, n, seq, a AS avg_temperature FROM n WHERE n % 2 = 0"""
)

STREAM_WINDOW_MIN_SQL = (
    CLASSIFIED_READINGS
    + f""",
m AS (SELECT sensor_id, window_start, window_end, min({{'v': temperature, 's': seq, 't': ts_s}}) AS b
      FROM k WHERE kind = 'on_time' AND {USABLE} GROUP BY 1, 2, 3)
SELECT sensor_id, to_timestamp(window_start) AS window_start, to_timestamp(window_end) AS window_end,
       b.s AS seq, b.t AS ts_s, b.v AS temperature FROM m"""
)

STREAM_EVENT_WINDOW_COUNT_SQL = (
    CLASSIFIED_READINGS
    + """
SELECT sensor_id, to_timestamp(window_start) AS window_start, to_timestamp(window_end) AS window_end,
       count(*) AS count
FROM k WHERE kind = 'on_time' GROUP BY sensor_id, window_start, window_end"""
)

STREAM_ALLOWED_LATENESS_SQL = (
    CLASSIFIED_READINGS
    + f""",
u AS (SELECT * FROM k WHERE {USABLE}),
o AS (SELECT sensor_id, window_start, window_end, min({{'v': temperature, 's': seq, 't': ts_s}}) AS b
      FROM u WHERE kind = 'on_time' GROUP BY 1, 2, 3),
r AS (SELECT *, min({{'v': temperature, 's': seq, 't': ts_s}}) OVER (
          PARTITION BY sensor_id, window_start ORDER BY seq
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
      FROM u WHERE kind IN ('on_time', 'update'))
SELECT 'on_time' AS kind, CAST(NULL AS BIGINT) AS trigger_seq, sensor_id,
       to_timestamp(window_start) AS window_start, to_timestamp(window_end) AS window_end,
       b.s AS seq, b.t AS ts_s, b.v AS temperature FROM o
UNION ALL
SELECT 'update', seq, sensor_id, to_timestamp(window_start), to_timestamp(window_end),
       b.s, b.t, b.v FROM r WHERE kind = 'update'
UNION ALL
SELECT 'late', seq, sensor_id, to_timestamp(window_start), to_timestamp(window_end),
       seq, ts_s, temperature FROM k WHERE kind = 'late'"""
)

STREAM_PROCESSING_WINDOW_COUNT_SQL = (
    DISTINCT_READINGS
    + """
SELECT sensor_id, make_timestamp(w) AS window_start, make_timestamp(w + 5000000) AS window_end,
       count(*) AS count
FROM (SELECT sensor_id, CAST(floor(epoch_us(arrival_ts) / 5000000) AS BIGINT) * 5000000 AS w FROM d)
GROUP BY sensor_id, w"""
)

STREAM_ROUTE_OUTPUTS_SQL = (
    DISTINCT_READINGS
    + """
SELECT CASE WHEN NOT isnan(temperature) AND temperature > 30 THEN 'high' ELSE 'low' END AS route,
       seq, sensor_id, ts_s, temperature
FROM d WHERE temperature IS NOT NULL"""
)

STREAM_KAFKA_PUBLISH_SQL = (
    DISTINCT_READINGS
    + "\nSELECT seq, 'SensorReading{id=''' || sensor_id || ''', timestamp=' || CAST(ts_s AS VARCHAR)"
    + " || ', temperature=' || "
    + java_text("temperature")
    + " || '}' AS value FROM d WHERE temperature IS NOT NULL"
)

STREAM_DOCUMENT_INDEX_SQL = (
    DISTINCT_READINGS
    + """,
docs AS (SELECT sensor_id || '-' || CAST(seq AS VARCHAR) AS doc_id, sensor_id AS id, """
    + java_text("temperature")
    + """ AS temp, CAST(ts_s AS VARCHAR) AS ts FROM d WHERE temperature IS NOT NULL)
SELECT * FROM docs
UNION ALL
SELECT * FROM sensor_index WHERE doc_id NOT IN (SELECT doc_id FROM docs)"""
)

STREAM_KV_LATEST_SQL = (
    DISTINCT_READINGS
    + """,
latest AS (SELECT sensor_id AS field, arg_max(temperature, seq) AS t FROM d
           WHERE temperature IS NOT NULL GROUP BY 1),
upd AS (SELECT field, """
    + java_text("t")
    + """ AS value FROM latest)
SELECT coalesce(u.field, h.field) AS field, coalesce(u.value, h.value) AS value
FROM latest_temp_hash h FULL OUTER JOIN upd u ON h.field = u.field"""
)

STREAM_JDBC_UPSERT_SQL = (
    DISTINCT_READINGS
    + f""",
w AS (SELECT * FROM d WHERE {USABLE} AND abs(temperature) != 'Infinity'::DOUBLE AND length(sensor_id) <= 20),
latest AS (SELECT sensor_id AS id, arg_max(temperature, seq) AS temp FROM w GROUP BY 1)
SELECT t.id, coalesce(l.temp, t.temp) AS temp FROM sensor_temp t LEFT JOIN latest l ON t.id = l.id
UNION ALL
SELECT id, temp FROM latest WHERE id NOT IN (SELECT id FROM sensor_temp)"""
)

# First delivery of every record: a topic message by (topic, partition, offset), a file line by seq.
FIRST_DELIVERIES = (
    "WITH"
    + TAGGED_LINES
    + """,
first AS (
  SELECT * FROM tagged
  QUALIFY row_number() OVER (
    PARTITION BY topic, kafka_partition, kafka_offset, CASE WHEN topic IS NULL THEN seq END
    ORDER BY seq) = 1)"""
)

LAND_READING_LINES_SQL = (
    FIRST_DELIVERIES
    + """
SELECT seq, CASE WHEN topic IS NOT NULL THEN 'topic' ELSE 'file' END AS origin, kafka_partition,
       kafka_offset, file_name, fields[1] AS sensor_id, CAST(f2 AS BIGINT) AS ts_s,
       CAST(f3 AS DOUBLE) AS temperature
FROM first WHERE reason IS NULL"""
)

KAFKA_READINGS_INGEST_SQL = (
    FIRST_DELIVERIES
    + "\nSELECT kafka_partition, kafka_offset, value FROM first WHERE topic = 'sensor'"
)

KAFKA_ETL_JOB_SQL = (
    FIRST_DELIVERIES
    + """
SELECT kafka_partition, kafka_offset,
       'SensorReading{id=''' || fields[1] || ''', timestamp=' || CAST(CAST(f2 AS BIGINT) AS VARCHAR)
       || ', temperature=' || """
    + java_text("CAST(f3 AS DOUBLE)")
    + """ || '}' AS value
FROM first WHERE topic = 'sensor' AND reason IS NULL"""
)

STREAM_WINDOW_APPLY_SQL = (
    DISTINCT_READINGS
    + """
SELECT sensor_id, (epoch_us(arrival_ts) // 5000000 + 1) * 5000 AS window_end_ms, count(*) AS count,
       median(temperature) FILTER (WHERE isfinite(temperature)) AS median_temperature
FROM d GROUP BY ALL"""
)

HOURLY_SENSOR_TABLE_SQL = f"""
SELECT sensor_id, CASE WHEN ts_s BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(ts_s - ((ts_s % 3600) + 3600) % 3600) END AS hour_start,
       count(*) AS readings, min(temperature) FILTER (WHERE isfinite(temperature)) AS min_temperature,
       max(temperature) FILTER (WHERE isfinite(temperature)) AS max_temperature,
       avg(temperature) FILTER (WHERE isfinite(temperature)) AS avg_temperature
FROM ({LAND_READING_LINES_SQL}) GROUP BY ALL"""

STREAM_CONNECT_SQL = (
    DISTINCT_READINGS
    + f""",
late AS (SELECT seq, ts_s < max(ts_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 62 AS is_late FROM d),
r AS (SELECT d.* FROM d JOIN late USING (seq) WHERE NOT coalesce(is_late, false) AND isfinite(temperature)),
landed AS ({LAND_READING_LINES_SQL}),
marked AS (SELECT *, ts_s < max(ts_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 62 AS is_late FROM landed),
l AS (SELECT sensor_id, ts_s, max(seq) AS seq, arg_max(temperature, seq) AS temperature FROM marked
      WHERE NOT coalesce(is_late, false) AND isfinite(temperature) GROUP BY ALL)
SELECT r.seq, r.sensor_id, r.ts_s, r.temperature, l.seq AS line_seq, l.ts_s AS line_ts_s, l.temperature AS line_temperature
FROM r ASOF LEFT JOIN l ON r.sensor_id = l.sensor_id AND r.ts_s >= l.ts_s"""
)

ORACLES = {
    "stream_connect": STREAM_CONNECT_SQL,
    "stream_window_apply": STREAM_WINDOW_APPLY_SQL,
    "hourly_sensor_table": HOURLY_SENSOR_TABLE_SQL,
    "stream_jump_alerts": STREAM_JUMP_ALERTS_SQL,
    "alert_topic_publish": ALERT_TOPIC_PUBLISH_SQL,
    "stream_rolling_max": STREAM_ROLLING_MAX_SQL,
    "stream_rolling_reduce": STREAM_ROLLING_REDUCE_SQL,
    "stream_keyed_count": STREAM_KEYED_COUNT_SQL,
    "stream_record_count": STREAM_RECORD_COUNT_SQL,
    "stream_count_window_avg": STREAM_COUNT_WINDOW_AVG_SQL,
    "stream_window_min": STREAM_WINDOW_MIN_SQL,
    "stream_event_window_count": STREAM_EVENT_WINDOW_COUNT_SQL,
    "stream_allowed_lateness": STREAM_ALLOWED_LATENESS_SQL,
    "stream_processing_window_count": STREAM_PROCESSING_WINDOW_COUNT_SQL,
    "stream_route_outputs": STREAM_ROUTE_OUTPUTS_SQL,
    "stream_kafka_publish": STREAM_KAFKA_PUBLISH_SQL,
    "stream_document_index": STREAM_DOCUMENT_INDEX_SQL,
    "stream_kv_latest": STREAM_KV_LATEST_SQL,
    "stream_jdbc_upsert": STREAM_JDBC_UPSERT_SQL,
    "land_reading_lines": LAND_READING_LINES_SQL,
    "kafka_readings_ingest": KAFKA_READINGS_INGEST_SQL,
    "kafka_etl_job": KAFKA_ETL_JOB_SQL,
}
