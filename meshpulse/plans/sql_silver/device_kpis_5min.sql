SELECT tenant_id, device_id, to_timestamp(floor(epoch(event_timestamp) / 300) * 300) AS window_start, event_date,
       count(*)::BIGINT AS event_count,
       avg(health_score::DECIMAL(38, 12))::DOUBLE AS avg_health_score,
       avg(signal_strength_dbm)::DOUBLE AS avg_signal_dbm,
       avg(throughput_mbps_down::DECIMAL(38, 12))::DOUBLE AS avg_throughput_down_mbps,
       avg(throughput_mbps_up::DECIMAL(38, 12))::DOUBLE AS avg_throughput_up_mbps,
       count(*) FILTER (WHERE reboot_flag)::BIGINT AS reboot_count,
       coalesce(sum(error_count), 0)::BIGINT AS total_errors,
       coalesce(sum(health_score::DECIMAL(38, 12)) >= 70 * count(health_score), false) AS is_healthy
FROM silver GROUP BY ALL
