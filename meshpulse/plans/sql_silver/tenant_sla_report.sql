-- One tenant's hourly SLA rows over the last 30 days.
WITH dh AS (
  SELECT tenant_id, event_date, event_hour, device_id, sum(health_score::DECIMAL(38, 12)) AS s, count(*) AS n
  FROM silver WHERE tenant_id = 'tenant_a' AND event_date >= '2026-03-02' GROUP BY ALL
)
SELECT tenant_id, event_date, event_hour,
       count(*)::BIGINT AS active_devices,
       count(*) FILTER (WHERE s >= 70 * n)::BIGINT AS healthy_devices,
       avg(s / n)::DOUBLE AS avg_tenant_health_score,
       round((100.0 * count(*) FILTER (WHERE s >= 70 * n) / count(*))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS healthy_device_pct
FROM dh GROUP BY tenant_id, event_date, event_hour
