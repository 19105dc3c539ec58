-- Per stored tenant value over the last 24 hours of ingest.
SELECT tenant_id,
       count(*)::BIGINT AS event_count,
       count(DISTINCT device_id)::BIGINT AS unique_devices,
       min(event_timestamp) AS earliest_event,
       max(event_timestamp) AS latest_event,
       min(_ingest_timestamp) AS earliest_ingest,
       max(_ingest_timestamp) AS latest_ingest
FROM telemetry_events
WHERE _ingest_timestamp >= TIMESTAMPTZ '2026-03-31 00:00:00+00'
GROUP BY tenant_id
