SELECT tenant_id, device_id, event_date, count(*) FILTER (WHERE reboot_flag)::BIGINT AS reboot_count,
       avg(health_score::DECIMAL(38, 12))::DOUBLE AS avg_health_score
FROM silver WHERE event_date >= '2026-03-02'
GROUP BY tenant_id, device_id, event_date
HAVING count(*) FILTER (WHERE reboot_flag) > 3
