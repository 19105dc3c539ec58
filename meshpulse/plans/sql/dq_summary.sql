-- Rows in, passed, quarantined (any blocking failure) and CRITICAL violations.
WITH f AS (
  SELECT
    coalesce(device_id IS NULL OR trim(device_id) = '', false) AS c1,
    coalesce(tenant_id IS NULL, false) AS c2,
    coalesce(event_timestamp IS NULL, false) AS c3,
    coalesce(event_timestamp > TIMESTAMPTZ '2026-04-01 00:05:00+00', false)
      OR coalesce(signal_strength_dbm < -120 OR signal_strength_dbm > 0, false)
      OR coalesce(throughput_mbps_down < 0, false) OR coalesce(throughput_mbps_up < 0, false)
      OR coalesce(connected_clients < 0, false) AS e
  FROM telemetry_events
)
SELECT count(*)::BIGINT AS total,
       count(*) FILTER (WHERE NOT (c1 OR c2 OR c3 OR e))::BIGINT AS passed,
       count(*) FILTER (WHERE c1 OR c2 OR c3 OR e)::BIGINT AS quarantined,
       (count(*) FILTER (WHERE c1) + count(*) FILTER (WHERE c2) + count(*) FILTER (WHERE c3))::BIGINT AS critical_failures
FROM f
