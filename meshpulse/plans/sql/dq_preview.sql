-- Four common faults among rows ingested in the last 24 hours.
SELECT count(*) FILTER (WHERE device_id IS NULL)::BIGINT AS null_device_id,
       count(*) FILTER (WHERE event_timestamp > TIMESTAMPTZ '2026-04-01 00:05:00+00')::BIGINT AS future_timestamp,
       count(*) FILTER (WHERE signal_strength_dbm < -120 OR signal_strength_dbm > 0)::BIGINT AS signal_out_of_range,
       count(*) FILTER (WHERE throughput_mbps_down < 0)::BIGINT AS negative_throughput
FROM telemetry_events
WHERE _ingest_timestamp >= TIMESTAMPTZ '2026-03-31 00:00:00+00'
