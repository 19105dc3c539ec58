-- Last hour's volume per stored tenant value, share and rank.
WITH c AS (
  SELECT tenant_id, count(*)::BIGINT AS event_count
  FROM telemetry_events
  WHERE _ingest_timestamp >= TIMESTAMPTZ '2026-03-31 23:00:00+00'
    AND _ingest_timestamp < TIMESTAMPTZ '2026-04-01 00:00:00+00'
  GROUP BY tenant_id
)
SELECT tenant_id, event_count,
       event_count / sum(event_count) OVER () AS share,
       event_count / sum(event_count) OVER () > 0.5 AS is_noisy,
       (rank() OVER (ORDER BY event_count DESC))::INTEGER AS rank
FROM c
