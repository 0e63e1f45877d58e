"""Reference SQL (DuckDB dialect) for :mod:`keyflow.plans.sink_jobs`."""

from keyflow.plans.line_sql import java_text

SINK_STATE_AUDIT_SQL = f"""
WITH due AS (
  SELECT 'hash' AS sink, sensor_id, arg_max(temperature, seq) AS t FROM readings WHERE temperature IS NOT NULL GROUP BY sensor_id
  UNION ALL
  SELECT 'table', sensor_id, arg_max(temperature, seq) FROM readings
  WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND NOT isinf(temperature) AND length(sensor_id) <= 20 GROUP BY sensor_id),
held AS (
  SELECT 'hash' AS sink, field AS sensor_id, value AS text, NULL AS number FROM latest_temp_hash
  UNION ALL SELECT 'table', id, NULL, temp FROM sensor_temp),
pairs AS (
  SELECT sink, sensor_id, t, text, number,
         text IS NOT NULL OR number IS NOT NULL AS is_held,
         CASE WHEN sink = 'hash' THEN text = {java_text("t")} ELSE number = t END AS same
  FROM due FULL JOIN held USING (sink, sensor_id))
SELECT sink, sensor_id, max(t) AS due_temperature, count_if(is_held) AS entries,
       CASE WHEN count_if(is_held) = 0 THEN 'missing' WHEN max(t) IS NULL THEN 'unfed'
            WHEN bool_and(coalesce(same, false)) THEN 'current' ELSE 'stale' END AS status
FROM pairs GROUP BY sink, sensor_id"""

INDEX_COPY_CLEANUP_SQL = """
WITH k AS (SELECT *, coalesce(starts_with(doc_id, id) AND regexp_full_match(substr(doc_id, length(id) + 1), '-[0-9]+'), false) AS keyed
           FROM sensor_index)
SELECT doc_id, id, temp, ts FROM k WHERE keyed OR id IS NULL OR temp IS NULL OR ts IS NULL OR NOT EXISTS (
  SELECT 1 FROM k o WHERE o.id = k.id AND o.temp = k.temp AND o.ts = k.ts AND (o.keyed OR o.doc_id < k.doc_id))"""

ORACLES = {"sink_state_audit": SINK_STATE_AUDIT_SQL, "index_copy_cleanup": INDEX_COPY_CLEANUP_SQL}
