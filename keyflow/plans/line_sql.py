"""Reference SQL (DuckDB dialect) for the jobs over raw reading lines.

Each constant states what one job of :mod:`keyflow.plans.line_jobs` returns,
over tables registered as views under their own names; the tests run both and
compare. The parsing rules are spelled out once in :data:`PARSED_LINES` and
shared by the statements.
"""

# Lines tagged with the first validation rule they break (reason is null when valid).
TAGGED_LINES = r"""
tagged AS (
  SELECT *,
    CASE WHEN n < 3 THEN 'too_few_fields'
         WHEN NOT coalesce(regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS BIGINT) IS NOT NULL, false)
           THEN 'bad_timestamp'
         WHEN NOT coalesce(regexp_full_match(f3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity)')
                  AND TRY_CAST(f3 AS DOUBLE) IS NOT NULL, false)
           THEN 'bad_temperature'
    END AS reason
  FROM (
    SELECT *, len(fields) AS n, fields[2] AS f2,
           regexp_replace(fields[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3
    FROM (
      SELECT *,
        CASE WHEN value = '' THEN ['']
             WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
             ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS fields
      FROM reading_lines
    )
  )
)"""

PARSED_LINES = (
    "WITH"
    + TAGGED_LINES
    + """,
parsed AS (
  SELECT seq, fields[1] AS sensor_id, CAST(f2 AS BIGINT) AS ts_s, CAST(f3 AS DOUBLE) AS temperature,
         arrival_ts
  FROM tagged WHERE reason IS NULL
)"""
)


def java_text(x: str) -> str:
    """DuckDB expression rendering double ``x`` as the JVM's ``Double.toString``."""
    return f"""(CASE WHEN isnan({x}) THEN 'NaN'
      WHEN {x} = 'Infinity'::DOUBLE THEN 'Infinity'
      WHEN {x} = '-Infinity'::DOUBLE THEN '-Infinity'
      WHEN {x} = 0 THEN CASE WHEN signbit({x}) THEN '-0.0' ELSE '0.0' END
      WHEN abs({x}) >= 0.001 AND abs({x}) < 10000000 THEN CAST({x} AS VARCHAR)
      ELSE CAST({x} / pow(10, floor(log10(abs({x})))) AS VARCHAR) || 'E'
           || CAST(CAST(floor(log10(abs({x}))) AS BIGINT) AS VARCHAR) END)"""


PARSE_READING_LINES_SQL = PARSED_LINES + "\nSELECT seq, sensor_id, ts_s, temperature FROM parsed"

QUARANTINE_REPORT_SQL = (
    "WITH"
    + TAGGED_LINES
    + """
SELECT CASE WHEN topic IS NOT NULL THEN 'topic' ELSE 'file' END AS origin, reason,
       count(*) AS lines, min(seq) AS first_seq
FROM tagged WHERE reason IS NOT NULL GROUP BY 1, 2"""
)

REDELIVERY_AUDIT_SQL = """
SELECT topic, kafka_partition, kafka_offset, count(*) AS deliveries, min(seq) AS first_seq,
       max(seq) AS last_seq, count(DISTINCT value) = 1 AS same_value
FROM reading_lines WHERE topic IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1"""

LINE_LENGTH_SQL = "SELECT seq, CAST(length(value) AS INTEGER) AS length FROM reading_lines"

EXPLODE_FIELDS_SQL = """
WITH f AS (
  SELECT seq,
    CASE WHEN value = '' THEN ['']
         WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS fields
  FROM reading_lines)
SELECT seq, CAST(i - 1 AS INTEGER) AS pos, fields[i] AS field
FROM f, range(1, len(fields) + 1) t(i)"""

PREFIX_FILTER_SQL = "SELECT seq, value FROM reading_lines WHERE starts_with(value, 'sensor_1')"

TEXT_FILE_ECHO_SQL = "SELECT seq, file_name, value AS line FROM reading_lines WHERE file_name IS NOT NULL"

EVENT_TIME_ECHO_SQL = (
    PARSED_LINES + "\nSELECT seq, sensor_id, ts_s, temperature, to_timestamp(ts_s) AS event_time FROM parsed"
)

ROLLING_MAX_JOB_SQL = (
    PARSED_LINES
    + """
SELECT seq, sensor_id,
       first_value(ts_s) OVER (PARTITION BY sensor_id ORDER BY seq) AS ts_s,
       max(temperature) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature
FROM parsed WHERE NOT isnan(temperature)"""
)

ROLLING_REDUCE_JOB_SQL = (
    PARSED_LINES
    + """
SELECT seq, sensor_id, ts_s,
       max(temperature) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature
FROM parsed WHERE NOT isnan(temperature)"""
)

ROUTE_SPLIT_JOB_SQL = (
    PARSED_LINES
    + """
SELECT seq, sensor_id, ts_s, temperature,
       CASE WHEN NOT isnan(temperature) AND temperature > 30 THEN 'high' ELSE 'low' END AS route
FROM parsed"""
)

CONNECT_CO_MAP_JOB_SQL = (
    PARSED_LINES
    + """
SELECT seq, sensor_id,
       CASE WHEN NOT isnan(temperature) AND temperature > 30 THEN temperature END AS temperature,
       CASE WHEN NOT isnan(temperature) AND temperature > 30 THEN 'high temp warning' ELSE 'normal' END AS message
FROM parsed"""
)

KEYED_COUNT_JOB_SQL = (
    PARSED_LINES
    + "\nSELECT seq, sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS count FROM parsed"
)

OPERATOR_STATE_COUNT_JOB_SQL = (
    PARSED_LINES + "\nSELECT seq, row_number() OVER (ORDER BY seq) AS count FROM parsed"
)

TEMPERATURE_JUMP_ALERTS_SQL = (
    PARSED_LINES
    + """,
p AS (SELECT seq, sensor_id, temperature,
             lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS previous_temperature
      FROM parsed WHERE NOT isnan(temperature))
SELECT seq, sensor_id, previous_temperature, temperature FROM p
WHERE previous_temperature IS NOT NULL
  AND NOT isnan(abs(temperature - previous_temperature))
  AND abs(temperature - previous_temperature) >= 10.0"""
)

MERGE_READING_SOURCES_SQL = (
    PARSED_LINES
    + """
SELECT 'readings' AS origin, seq, sensor_id, ts_s, temperature FROM readings
UNION ALL
SELECT 'lines' AS origin, seq, sensor_id, ts_s, temperature FROM parsed"""
)

PROCESSING_TIME_WINDOW_COUNT_SQL = (
    PARSED_LINES
    + """
SELECT sensor_id, make_timestamp(w) AS window_start, make_timestamp(w + 5000000) AS window_end,
       count(*) AS count
FROM (SELECT sensor_id, CAST(floor(epoch_us(arrival_ts) / 5000000) AS BIGINT) * 5000000 AS w FROM parsed)
GROUP BY sensor_id, w"""
)

WINDOW_APPLY_JOB_SQL = (
    PARSED_LINES
    + """
SELECT sensor_id, (CAST(floor(epoch_us(arrival_ts) / 5000000) AS BIGINT) + 1) * 5000 AS window_end_ms,
       count(*) AS count
FROM parsed GROUP BY 1, 2"""
)

COUNT_WINDOW_AVERAGE_JOB_SQL = (
    PARSED_LINES
    + """,
n AS (SELECT seq, sensor_id, temperature,
             row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS n,
             avg(temperature) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS a
      FROM parsed)
SELECT sensor_id, n, seq, a AS avg_temperature FROM n WHERE n % 2 = 0"""
)

# Rows with their watermark, 15 s window and lateness class (2 s delay, 60 s lateness).
CLASSIFIED_LINES = (
    PARSED_LINES
    + """,
c AS (
  SELECT *, CAST(floor(ts_s / 15) AS BIGINT) * 15 AS window_start,
         CAST(floor(ts_s / 15) AS BIGINT) * 15 + 15 AS window_end,
         max(ts_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm
  FROM parsed),
k AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < window_end THEN 'on_time'
                 WHEN wm < window_end + 60 THEN 'update' ELSE 'late' END AS kind
  FROM c)"""
)

WATERMARK_WINDOW_MIN_JOB_SQL = (
    CLASSIFIED_LINES
    + """,
m AS (SELECT sensor_id, window_start, window_end,
             min({'v': temperature, 's': seq, 't': ts_s}) AS b
      FROM k WHERE kind = 'on_time' AND NOT isnan(temperature)
      GROUP BY 1, 2, 3)
SELECT sensor_id, to_timestamp(window_start) AS window_start, to_timestamp(window_end) AS window_end,
       b.s AS seq, b.t AS ts_s, b.v AS temperature FROM m"""
)

ALLOWED_LATENESS_JOB_SQL = (
    CLASSIFIED_LINES
    + """,
u AS (SELECT * FROM k WHERE NOT isnan(temperature)),
o AS (SELECT sensor_id, window_start, window_end, min({'v': temperature, 's': seq, 't': ts_s}) AS b
      FROM u WHERE kind = 'on_time' GROUP BY 1, 2, 3),
r AS (SELECT *, min({'v': temperature, 's': seq, 't': ts_s}) OVER (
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

KAFKA_PUBLISH_JOB_SQL = (
    PARSED_LINES
    + "\nSELECT seq, 'SensorReading{id=''' || sensor_id || ''', timestamp=' || CAST(ts_s AS VARCHAR)"
    + " || ', temperature=' || "
    + java_text("temperature")
    + " || '}' AS value FROM parsed"
)

KV_LATEST_JOB_SQL = (
    PARSED_LINES
    + """,
latest AS (SELECT sensor_id AS field, arg_max(temperature, seq) AS t FROM parsed GROUP BY 1),
upd AS (SELECT field, """
    + java_text("t")
    + """ AS value FROM latest)
SELECT coalesce(u.field, h.field) AS field, coalesce(u.value, h.value) AS value
FROM latest_temp_hash h FULL OUTER JOIN upd u ON h.field = u.field"""
)

DOCUMENT_INDEX_JOB_SQL = (
    PARSED_LINES
    + """,
docs AS (SELECT sensor_id || '-' || CAST(seq AS VARCHAR) AS doc_id, sensor_id AS id, """
    + java_text("temperature")
    + """ AS temp, CAST(ts_s AS VARCHAR) AS ts FROM parsed)
SELECT * FROM docs
UNION ALL
SELECT * FROM sensor_index WHERE doc_id NOT IN (SELECT doc_id FROM docs)"""
)

JDBC_UPSERT_JOB_SQL = (
    PARSED_LINES
    + """,
w AS (SELECT * FROM parsed WHERE NOT isnan(temperature) AND abs(temperature) != 'Infinity'::DOUBLE
                            AND length(sensor_id) <= 20),
latest AS (SELECT sensor_id AS id, arg_max(temperature, seq) AS temp FROM w GROUP BY 1)
SELECT t.id, coalesce(l.temp, t.temp) AS temp FROM sensor_temp t LEFT JOIN latest l ON t.id = l.id
UNION ALL
SELECT id, temp FROM latest WHERE id NOT IN (SELECT id FROM sensor_temp)"""
)

ORACLES = {
    "parse_reading_lines": PARSE_READING_LINES_SQL,
    "quarantine_report": QUARANTINE_REPORT_SQL,
    "redelivery_audit": REDELIVERY_AUDIT_SQL,
    "line_length": LINE_LENGTH_SQL,
    "explode_fields": EXPLODE_FIELDS_SQL,
    "prefix_filter": PREFIX_FILTER_SQL,
    "text_file_echo": TEXT_FILE_ECHO_SQL,
    "event_time_echo": EVENT_TIME_ECHO_SQL,
    "rolling_max_job": ROLLING_MAX_JOB_SQL,
    "rolling_reduce_job": ROLLING_REDUCE_JOB_SQL,
    "route_split_job": ROUTE_SPLIT_JOB_SQL,
    "connect_co_map_job": CONNECT_CO_MAP_JOB_SQL,
    "keyed_count_job": KEYED_COUNT_JOB_SQL,
    "operator_state_count_job": OPERATOR_STATE_COUNT_JOB_SQL,
    "temperature_jump_alerts": TEMPERATURE_JUMP_ALERTS_SQL,
    "merge_reading_sources": MERGE_READING_SOURCES_SQL,
    "processing_time_window_count": PROCESSING_TIME_WINDOW_COUNT_SQL,
    "window_apply_job": WINDOW_APPLY_JOB_SQL,
    "count_window_average_job": COUNT_WINDOW_AVERAGE_JOB_SQL,
    "watermark_window_min_job": WATERMARK_WINDOW_MIN_JOB_SQL,
    "allowed_lateness_job": ALLOWED_LATENESS_JOB_SQL,
    "kafka_publish_job": KAFKA_PUBLISH_JOB_SQL,
    "kv_latest_job": KV_LATEST_JOB_SQL,
    "document_index_job": DOCUMENT_INDEX_JOB_SQL,
    "jdbc_upsert_job": JDBC_UPSERT_JOB_SQL,
}
