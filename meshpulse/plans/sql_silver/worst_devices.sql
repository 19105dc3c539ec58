WITH daily AS (
  SELECT device_id, event_date,
         avg(health_score::DECIMAL(38, 12))::DOUBLE AS avg_health_score,
         count(*) FILTER (WHERE reboot_flag) AS reboots, coalesce(sum(error_count), 0) AS errors,
         count(*) FILTER (WHERE signal_quality_bucket = 'POOR') AS poor
  FROM silver WHERE tenant_id = 'tenant_a' AND event_date >= '2026-03-25'
  GROUP BY device_id, event_date
), per AS (
  SELECT device_id, avg(avg_health_score::DECIMAL(38, 12)) AS m,
         sum(reboots)::BIGINT AS total_reboots, sum(errors)::BIGINT AS total_errors,
         sum(poor)::BIGINT AS poor_signal_events
  FROM daily GROUP BY device_id
)
SELECT device_id, m::DOUBLE AS avg_health_score, total_reboots, total_errors, poor_signal_events,
       (row_number() OVER (ORDER BY m, device_id))::INTEGER AS rank
FROM per QUALIFY rank <= 50
