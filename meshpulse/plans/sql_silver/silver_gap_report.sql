-- Expected rows against silver of the bronze rows ingested on other days than 2026-03-18.
WITH held AS (
  SELECT tenant_id, event_id, max(_source_ingest_ts) AS held_ts FROM enriched
  WHERE event_id IS NOT NULL AND strftime(_source_ingest_ts, '%Y-%m-%d') <> '2026-03-18' GROUP BY ALL
), unkeyed AS (
  SELECT DISTINCT * FROM enriched WHERE event_id IS NULL AND strftime(_source_ingest_ts, '%Y-%m-%d') = '2026-03-18'
), gaps AS (
  SELECT s.tenant_id, s._source_ingest_ts, held_ts IS NULL AS missing
  FROM silver s LEFT JOIN held USING (tenant_id, event_id)
  WHERE s.event_id IS NOT NULL AND (held_ts IS NULL OR held_ts < s._source_ingest_ts)
  UNION ALL
  SELECT tenant_id, _source_ingest_ts, true FROM unkeyed
)
SELECT date_trunc('hour', _source_ingest_ts) AS ingest_hour, tenant_id,
       count(*) FILTER (WHERE missing) AS missing_events, count(*) FILTER (WHERE NOT missing) AS outdated_events
FROM gaps GROUP BY ALL
