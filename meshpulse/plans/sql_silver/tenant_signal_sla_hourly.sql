WITH dh AS (
  SELECT tenant_id, event_date, event_hour, device_id,
         sum(signal_strength_dbm) AS s, count(signal_strength_dbm) AS n
  FROM silver GROUP BY ALL
)
SELECT tenant_id, event_date, event_hour,
       count(*)::BIGINT AS active_devices,
       count(*) FILTER (WHERE n > 0 AND s >= -65 * n)::BIGINT AS healthy_devices,
       round((100.0 * count(*) FILTER (WHERE n > 0 AND s >= -65 * n) / count(*))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS healthy_device_pct
FROM dh GROUP BY tenant_id, event_date, event_hour
