-- Rows landed after their UTC event day ended, per stored tenant value and event date.
WITH r AS (
  SELECT tenant_id,
         CAST(timezone('UTC', event_timestamp) AS DATE) AS d,
         CAST(_ingest_date AS DATE) AS ingest_d,
         _ingest_timestamp
  FROM telemetry_events WHERE event_timestamp IS NOT NULL
)
SELECT tenant_id, strftime(d, '%Y-%m-%d') AS event_date,
       count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE ingest_d > d)::BIGINT AS late_rows,
       max(CASE WHEN ingest_d > d THEN date_diff('day', d, ingest_d) END)::INTEGER AS max_delay_days,
       max(_ingest_timestamp) AS last_ingest
FROM r GROUP BY tenant_id, d
