-- Bronze rows failing no blocking rule, enriched, repeats kept.
-- Registered as the view "enriched" by the checks that read it.
WITH passing AS (
  SELECT * FROM telemetry_events
  WHERE NOT (coalesce(device_id IS NULL OR trim(device_id) = '', false)
          OR coalesce(tenant_id IS NULL, false)
          OR coalesce(event_timestamp IS NULL, false)
          OR coalesce(event_timestamp > TIMESTAMPTZ '2026-04-01 00:05:00+00', false)
          OR coalesce(signal_strength_dbm < -120 OR signal_strength_dbm > 0, false)
          OR coalesce(throughput_mbps_down < 0, false) OR coalesce(throughput_mbps_up < 0, false)
          OR coalesce(connected_clients < 0, false))
)
  SELECT event_id, tenant_id, device_id, device_model, firmware_version, event_timestamp,
         strftime(timezone('UTC', event_timestamp), '%Y-%m-%d') AS event_date,
         CAST(hour(timezone('UTC', event_timestamp)) AS INTEGER) AS event_hour,
         signal_strength_dbm,
         CASE WHEN signal_strength_dbm >= -50 THEN 'EXCELLENT' WHEN signal_strength_dbm >= -60 THEN 'GOOD'
              WHEN signal_strength_dbm >= -70 THEN 'FAIR' WHEN signal_strength_dbm >= -80 THEN 'POOR'
              ELSE 'UNUSABLE' END AS signal_quality_bucket,
         throughput_mbps_down, throughput_mbps_up,
         CASE WHEN throughput_mbps_down > 0
              THEN round((throughput_mbps_up / throughput_mbps_down)::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE END AS throughput_ratio,
         connected_clients, cpu_utilization_pct, memory_utilization_pct,
         round((
           CAST(CASE WHEN signal_strength_dbm IS NULL THEN 50
                     ELSE least(100, greatest(0, (signal_strength_dbm + 100) * 2)) END AS DOUBLE) * 0.40
           + (CASE WHEN cpu_utilization_pct IS NULL THEN 50.0 ELSE greatest(0.0, 100 - cpu_utilization_pct) END) * 0.20
           + (CASE WHEN memory_utilization_pct IS NULL THEN 50.0 ELSE greatest(0.0, 100 - memory_utilization_pct) END) * 0.20
           + (CASE WHEN throughput_mbps_down IS NULL OR throughput_mbps_down = 0 THEN 50.0
                   WHEN throughput_mbps_up IS NULL THEN 100.0
                   ELSE least(100.0, greatest(0.0, throughput_mbps_up / throughput_mbps_down * 100)) END) * 0.20
         )::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS health_score,
         reboot_flag,
         CAST(coalesce(len(error_codes), 0) AS INTEGER) AS error_count,
         geo_region,
         _ingest_timestamp AS _source_ingest_ts
  FROM passing
