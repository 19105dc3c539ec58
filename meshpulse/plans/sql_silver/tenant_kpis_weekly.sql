WITH dh AS (
  SELECT tenant_id, date_trunc('week', event_date::DATE)::DATE AS week_start, device_id, event_date, event_hour,
         sum(health_score::DECIMAL(38, 12)) >= 70 * count(*) AS healthy
  FROM silver GROUP BY ALL
), hours AS (
  SELECT tenant_id, week_start, 100.0 * count(*) FILTER (WHERE healthy) / count(*) AS healthy_hours_pct FROM dh GROUP BY ALL
), events AS (
  SELECT tenant_id, date_trunc('week', event_date::DATE)::DATE AS week_start,
         count(DISTINCT device_id) AS active_devices, count(*) AS event_count,
         avg(health_score::DECIMAL(38, 12))::DOUBLE AS avg_health_score,
         count(*) FILTER (WHERE reboot_flag) AS reboot_count, coalesce(sum(error_count), 0)::BIGINT AS total_errors
  FROM silver GROUP BY ALL
)
SELECT tenant_id, week_start, active_devices, event_count, avg_health_score, healthy_hours_pct::DOUBLE AS healthy_hours_pct,
       reboot_count, total_errors
FROM events JOIN hours USING (tenant_id, week_start)
