"""Reference SQL (DuckDB dialect) for the jobs over typed readings and text lines.

Each constant states what one job of :mod:`keyflow.plans.reading_jobs` or
:mod:`keyflow.plans.text_jobs` returns; the tests run both and compare.
"""

# Each seq once; copies of a delivery are identical rows. (Grouping by seq rather
# than SELECT DISTINCT also sidesteps a DuckDB planner issue with NaN filters.)
DISTINCT_READINGS = """WITH d AS (
  SELECT seq, any_value(sensor_id) AS sensor_id, any_value(ts_s) AS ts_s,
         any_value(temperature) AS temperature, any_value(arrival_ts) AS arrival_ts
  FROM readings GROUP BY seq)"""
USABLE = "temperature IS NOT NULL AND NOT isnan(temperature)"

READINGS_DEDUP_SQL = "SELECT DISTINCT * FROM readings"

ID_LENGTH_SQL = (
    DISTINCT_READINGS + "\nSELECT seq, sensor_id, CAST(length(sensor_id) AS INTEGER) AS id_length FROM d"
)

LATEST_READING_PER_SENSOR_SQL = f"""
SELECT sensor_id, max(seq) AS seq, arg_max(ts_s, seq) AS ts_s, arg_max(temperature, seq) AS temperature,
       arg_max(arrival_ts, seq) AS arrival_ts
FROM readings WHERE {USABLE} GROUP BY sensor_id"""

ROLLING_MAX_BY_SQL = (
    DISTINCT_READINGS
    + f""",
r AS (SELECT seq, sensor_id,
             max({{'v': temperature, 'n': -seq, 's': seq, 't': ts_s}}) OVER (
               PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
      FROM d WHERE {USABLE})
SELECT seq, sensor_id, b.s AS max_seq, b.t AS max_ts_s, b.v AS temperature FROM r"""
)

ROLLING_SUM_SQL = (
    DISTINCT_READINGS
    + f"""
SELECT seq, sensor_id, first_value(ts_s) OVER (PARTITION BY sensor_id ORDER BY seq) AS ts_s,
       sum(temperature) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature
FROM d WHERE {USABLE}"""
)

ROLLING_STATS_PER_READING_SQL = (
    DISTINCT_READINGS
    + f""",
v AS (SELECT *, CASE WHEN {USABLE} THEN temperature END AS t FROM d)
SELECT seq, sensor_id,
       count(*) OVER w AS n, min(t) OVER w AS running_min, max(t) OVER w AS running_max,
       sum(t) OVER w AS running_sum
FROM v
WINDOW w AS (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
)

# Distinct readings with watermark, 15 s window and lateness class (2 s delay, 60 s lateness).
CLASSIFIED_READINGS = (
    DISTINCT_READINGS
    + """,
c AS (
  SELECT *, CAST(floor(ts_s / 15) AS BIGINT) * 15 AS window_start,
         CAST(floor(ts_s / 15) AS BIGINT) * 15 + 15 AS window_end,
         max(ts_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm
  FROM d),
k AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < window_end THEN 'on_time'
                 WHEN wm < window_end + 60 THEN 'update' ELSE 'late' END AS kind
  FROM c)"""
)

LATENESS_CLASSIFICATION_SQL = (
    CLASSIFIED_READINGS + "\nSELECT seq, sensor_id, ts_s, wm, window_start, window_end, kind FROM k"
)

LATE_ROWS_REPORT_SQL = (
    CLASSIFIED_READINGS
    + """
SELECT sensor_id, CAST(to_timestamp(ts_s) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) FILTER (WHERE kind = 'on_time') AS n_on_time,
       count(*) FILTER (WHERE kind = 'update') AS n_update,
       count(*) FILTER (WHERE kind = 'late') AS n_late
FROM k GROUP BY 1, 2"""
)

ASCENDING_WATERMARK_SQL = (
    DISTINCT_READINGS
    + """,
w AS (SELECT seq, sensor_id, ts_s,
             max(ts_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
      FROM d)
SELECT seq, sensor_id, ts_s, watermark, coalesce(ts_s < watermark, false) AS out_of_order FROM w"""
)


def _sessions(stats: str) -> str:
    return (
        DISTINCT_READINGS
        + """,
g AS (SELECT *, CASE WHEN lag(ts_s) OVER (PARTITION BY sensor_id ORDER BY ts_s, seq) IS NULL
                      OR ts_s - lag(ts_s) OVER (PARTITION BY sensor_id ORDER BY ts_s, seq) > 60
                     THEN 1 ELSE 0 END AS starts
      FROM d),
s AS (SELECT *, sum(starts) OVER (PARTITION BY sensor_id ORDER BY ts_s, seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM g)
SELECT sensor_id, to_timestamp(min(ts_s)) AS session_start, to_timestamp(max(ts_s) + 60) AS session_end,
       count(*) AS count"""
        + stats
        + "\nFROM s GROUP BY sensor_id, sid"
    )


SESSION_WINDOW_COUNT_SQL = _sessions("")

SESSION_SUMMARY_SQL = _sessions(
    f""",
       min(temperature) FILTER (WHERE {USABLE}) AS min_temperature,
       max(temperature) FILTER (WHERE {USABLE}) AS max_temperature,
       avg(temperature) FILTER (WHERE {USABLE}) AS avg_temperature"""
)

SLIDING_WINDOW_COUNT_SQL = (
    DISTINCT_READINGS
    + """,
w AS (SELECT sensor_id, epoch_us(arrival_ts) AS t,
             CAST(floor(epoch_us(arrival_ts) / 10000000) AS BIGINT) * 10000000 AS s FROM d)
SELECT sensor_id, make_timestamp(s) AS window_start, make_timestamp(s + 2000000) AS window_end,
       count(*) AS count
FROM w WHERE t < s + 2000000 GROUP BY sensor_id, s"""
)

TUMBLING_COUNT_WINDOW_AVG_SQL = (
    DISTINCT_READINGS
    + f""",
n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS n FROM d WHERE {USABLE})
SELECT sensor_id, CAST(floor((n - 1) / 10) AS BIGINT) + 1 AS block, min(seq) AS first_seq,
       max(seq) AS last_seq, avg(temperature) AS avg_temperature
FROM n GROUP BY 1, 2 HAVING count(*) = 10"""
)

# Tokens of text lines: split at single spaces with trailing empty tokens dropped.
TOKENS = """
WITH f AS (
  SELECT line_id,
    CASE WHEN value = '' THEN ['']
         WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS toks
  FROM text_lines),
t AS (SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS word
      FROM f, range(1, len(toks) + 1) r(i))"""

BATCH_WORD_COUNT_SQL = TOKENS + "\nSELECT word, count(*) AS count FROM t GROUP BY word"

STREAMING_WORD_COUNT_SQL = (
    TOKENS
    + "\nSELECT line_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS count FROM t"
)

WATERMARK_DELAY_REPORT_SQL = (
    DISTINCT_READINGS
    + """,
s AS (SELECT ts_s - ((ts_s % 15) + 15) % 15 + 15 AS window_end,
             max(ts_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM d),
c AS (SELECT delay_s, sum(count(*)) OVER (ORDER BY delay_s) AS kept, sum(count(*)) OVER () AS total
      FROM (SELECT coalesce(greatest(seen - window_end + 1, 0), 0) AS delay_s FROM s) GROUP BY delay_s)
SELECT CAST(share AS INTEGER) AS share, CAST(min(delay_s) AS BIGINT) AS delay_s, CAST(min(kept) AS BIGINT) AS kept,
       CAST(any_value(total) AS BIGINT) AS total
FROM c, (VALUES (9000), (9900), (9990), (9999), (10000)) v(share) WHERE kept * 10000 >= share * total GROUP BY share"""
)

HIGH_TEMPERATURE_SPELLS_SQL = (
    DISTINCT_READINGS
    + f""",
r AS (SELECT *, temperature > 30 AS high, row_number() OVER o AS n, lead(ts_s) OVER o AS next_ts
      FROM d WHERE {USABLE} WINDOW o AS (PARTITION BY sensor_id ORDER BY ts_s, seq)),
g AS (SELECT *, n - row_number() OVER (PARTITION BY sensor_id ORDER BY n) AS spell FROM r WHERE high)
SELECT sensor_id, arg_min(seq, n) AS first_seq, arg_min(ts_s, n) AS start_ts_s,
       arg_max({{'t': next_ts}}, n).t AS end_ts_s, count(*) AS readings, max(temperature) AS max_temperature
FROM g GROUP BY sensor_id, spell"""
)

TIME_WEIGHTED_HOURS_SQL = (
    DISTINCT_READINGS
    + f""",
r AS (SELECT sensor_id, ts_s, arg_max(temperature, seq) AS t FROM d
      WHERE {USABLE} AND abs(temperature) != 'Infinity'::DOUBLE GROUP BY ALL),
h AS (SELECT *, least(ts_s + 3600, coalesce(lead(ts_s) OVER (PARTITION BY sensor_id ORDER BY ts_s), ts_s + 3600)) AS until FROM r),
p AS (SELECT *, unnest(range(ts_s - ((ts_s % 3600) + 3600) % 3600, until, 3600)) AS hour FROM h)
SELECT sensor_id, to_timestamp(hour) AS hour_start,
       CAST(sum(least(until, hour + 3600) - greatest(ts_s, hour)) AS BIGINT) AS covered_s,
       sum(t * (least(until, hour + 3600) - greatest(ts_s, hour))) / covered_s AS avg_temperature
FROM p GROUP BY sensor_id, hour"""
)

ORACLES = {
    "watermark_delay_report": WATERMARK_DELAY_REPORT_SQL,
    "high_temperature_spells": HIGH_TEMPERATURE_SPELLS_SQL,
    "time_weighted_hours": TIME_WEIGHTED_HOURS_SQL,
    "readings_dedup": READINGS_DEDUP_SQL,
    "id_length": ID_LENGTH_SQL,
    "latest_reading_per_sensor": LATEST_READING_PER_SENSOR_SQL,
    "rolling_max_by": ROLLING_MAX_BY_SQL,
    "rolling_sum": ROLLING_SUM_SQL,
    "rolling_stats_per_reading": ROLLING_STATS_PER_READING_SQL,
    "lateness_classification": LATENESS_CLASSIFICATION_SQL,
    "late_rows_report": LATE_ROWS_REPORT_SQL,
    "ascending_watermark": ASCENDING_WATERMARK_SQL,
    "session_window_count": SESSION_WINDOW_COUNT_SQL,
    "session_summary": SESSION_SUMMARY_SQL,
    "sliding_window_count": SLIDING_WINDOW_COUNT_SQL,
    "tumbling_count_window_avg": TUMBLING_COUNT_WINDOW_AVG_SQL,
    "batch_word_count": BATCH_WORD_COUNT_SQL,
    "streaming_word_count": STREAMING_WORD_COUNT_SQL,
}
