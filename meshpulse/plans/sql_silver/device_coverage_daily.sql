SELECT event_date, tenant_id, count(DISTINCT device_id)::BIGINT AS unique_devices
FROM silver WHERE event_date >= '2026-03-25' GROUP BY event_date, tenant_id
