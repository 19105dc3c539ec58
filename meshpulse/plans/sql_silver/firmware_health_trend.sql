SELECT tenant_id, event_date, firmware_version, count(DISTINCT device_id) AS active_devices, count(*) AS event_count,
       avg(health_score::DECIMAL(38, 12))::DOUBLE AS avg_health_score,
       count(*) FILTER (WHERE reboot_flag) AS reboot_count,
       count(*) FILTER (WHERE reboot_flag) / count(DISTINCT device_id) AS reboot_rate
FROM silver GROUP BY tenant_id, event_date, firmware_version
