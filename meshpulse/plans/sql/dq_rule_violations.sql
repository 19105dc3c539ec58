-- Violations per graded rule over every bronze row (NULL tests pass).
WITH c AS (
  SELECT
    count(*) FILTER (WHERE device_id IS NULL OR trim(device_id) = '') AS v1,
    count(*) FILTER (WHERE tenant_id IS NULL) AS v2,
    count(*) FILTER (WHERE event_timestamp IS NULL) AS v3,
    count(*) FILTER (WHERE event_timestamp > TIMESTAMPTZ '2026-04-01 00:05:00+00') AS v4,
    count(*) FILTER (WHERE signal_strength_dbm < -120 OR signal_strength_dbm > 0) AS v5,
    count(*) FILTER (WHERE throughput_mbps_down < 0 OR throughput_mbps_up < 0) AS v6,
    count(*) FILTER (WHERE cpu_utilization_pct < 0 OR cpu_utilization_pct > 100) AS v7,
    count(*) FILTER (WHERE memory_utilization_pct < 0 OR memory_utilization_pct > 100) AS v8,
    count(*) FILTER (WHERE connected_clients < 0) AS v9
  FROM telemetry_events
)
SELECT 'device_id_not_null' AS rule, 'CRITICAL' AS severity, v1::BIGINT AS violations FROM c UNION ALL
SELECT 'tenant_id_not_null', 'CRITICAL', v2::BIGINT FROM c UNION ALL
SELECT 'event_timestamp_not_null', 'CRITICAL', v3::BIGINT FROM c UNION ALL
SELECT 'event_timestamp_not_future', 'ERROR', v4::BIGINT FROM c UNION ALL
SELECT 'signal_strength_in_range', 'ERROR', v5::BIGINT FROM c UNION ALL
SELECT 'throughput_non_negative', 'ERROR', v6::BIGINT FROM c UNION ALL
SELECT 'cpu_pct_in_range', 'WARN', v7::BIGINT FROM c UNION ALL
SELECT 'memory_pct_in_range', 'WARN', v8::BIGINT FROM c UNION ALL
SELECT 'connected_clients_non_negative', 'ERROR', v9::BIGINT FROM c
