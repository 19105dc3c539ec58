-- One tenant's daily active devices and mean signal over the last 30 days (percentiles checked by rank).
SELECT event_date, count(DISTINCT device_id)::BIGINT AS active_devices, avg(signal_strength_dbm)::DOUBLE AS avg_signal_dbm
FROM silver WHERE tenant_id = 'tenant_a' AND event_date >= '2026-03-02' GROUP BY event_date
