SELECT tenant_id, device_id, event_date,
       count(*)::BIGINT AS event_count,
       avg(signal_strength_dbm)::DOUBLE AS avg_signal_dbm,
       avg(throughput_mbps_down::DECIMAL(38, 12))::DOUBLE AS avg_throughput_down_mbps,
       avg(throughput_mbps_up::DECIMAL(38, 12))::DOUBLE AS avg_throughput_up_mbps,
       avg(connected_clients)::DOUBLE AS avg_connected_clients,
       max(connected_clients) AS peak_connected_clients,
       count(*) FILTER (WHERE reboot_flag)::BIGINT AS reboot_count,
       coalesce(sum(error_count), 0)::BIGINT AS total_errors,
       count(*) FILTER (WHERE signal_quality_bucket = 'POOR')::BIGINT AS poor_signal_events
FROM silver GROUP BY tenant_id, device_id, event_date
