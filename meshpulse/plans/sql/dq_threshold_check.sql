-- Violation rates of three rules against their limits.
WITH c AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE device_id IS NULL OR trim(device_id) = '') AS nd,
         count(*) FILTER (WHERE signal_strength_dbm < -120 OR signal_strength_dbm > 0) AS sig,
         count(*) FILTER (WHERE event_timestamp > TIMESTAMPTZ '2026-04-01 00:05:00+00') AS fut
  FROM telemetry_events
), r AS (
  SELECT 'null_device_id_pct' AS check_name, nd AS violations, total, 0.01 AS threshold FROM c UNION ALL
  SELECT 'invalid_signal_pct', sig, total, 0.05 FROM c UNION ALL
  SELECT 'future_timestamp_pct', fut, total, 0.0 FROM c
)
SELECT check_name, violations::BIGINT AS violations, total::BIGINT AS total,
       CASE WHEN total = 0 THEN 0.0 ELSE violations / total END AS rate,
       threshold::DOUBLE AS threshold,
       (CASE WHEN total = 0 THEN 0.0 ELSE violations / total END) > threshold AS breached
FROM r
