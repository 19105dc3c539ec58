-- Share of the last day's events ingested within each tenant's agreed delay.
WITH e AS (
  SELECT tenant_id, _ingest_timestamp - event_timestamp AS lag
  FROM telemetry_events
  WHERE _ingest_timestamp >= TIMESTAMPTZ '2026-03-31 00:00:00+00' AND event_timestamp IS NOT NULL
), j AS (
  SELECT t.tenant_id, t.sla_minutes,
         count(e.tenant_id)::BIGINT AS event_count,
         count(*) FILTER (WHERE e.lag <= to_minutes(t.sla_minutes))::BIGINT AS on_time_events
  FROM tenants t LEFT JOIN e ON e.tenant_id = t.tenant_id
  WHERE t.sla_minutes IS NOT NULL
  GROUP BY t.tenant_id, t.sla_minutes
)
SELECT tenant_id, sla_minutes, event_count, on_time_events,
       CASE WHEN event_count > 0
            THEN round((100.0 * on_time_events / event_count)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE END AS on_time_pct
FROM j
