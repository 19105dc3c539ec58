-- Failures per declarative expectation over every bronze row.
WITH c AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE event_id IS NULL) AS f1,
         count(*) FILTER (WHERE device_id IS NULL OR device_id = '') AS f2,
         count(*) FILTER (WHERE tenant_id IS NULL) AS f3,
         count(*) FILTER (WHERE event_timestamp IS NULL) AS f4,
         count(*) FILTER (WHERE event_timestamp > TIMESTAMPTZ '2026-04-01 00:05:00+00') AS f5,
         count(*) FILTER (WHERE signal_strength_dbm < -120 OR signal_strength_dbm > 0) AS f6,
         count(*) FILTER (WHERE throughput_mbps_down < 0 OR throughput_mbps_up < 0) AS f7,
         count(*) FILTER (WHERE cpu_utilization_pct < 0 OR cpu_utilization_pct > 100) AS f8,
         count(*) FILTER (WHERE memory_utilization_pct < 0 OR memory_utilization_pct > 100) AS f9
  FROM telemetry_events
)
SELECT 'valid_event_id' AS expectation, 'warn' AS action, f1::BIGINT AS failed_records, total::BIGINT AS total_records FROM c UNION ALL
SELECT 'device_id_not_null', 'fail', f2::BIGINT, total::BIGINT FROM c UNION ALL
SELECT 'tenant_id_not_null', 'fail', f3::BIGINT, total::BIGINT FROM c UNION ALL
SELECT 'event_timestamp_not_null', 'fail', f4::BIGINT, total::BIGINT FROM c UNION ALL
SELECT 'event_timestamp_not_future', 'drop', f5::BIGINT, total::BIGINT FROM c UNION ALL
SELECT 'signal_strength_in_range', 'drop', f6::BIGINT, total::BIGINT FROM c UNION ALL
SELECT 'throughput_non_negative', 'drop', f7::BIGINT, total::BIGINT FROM c UNION ALL
SELECT 'cpu_pct_in_range', 'warn', f8::BIGINT, total::BIGINT FROM c UNION ALL
SELECT 'memory_pct_in_range', 'warn', f9::BIGINT, total::BIGINT FROM c
