-- Repeated and conflicting deliveries per stored tenant value.
WITH k AS (
  SELECT tenant_id, event_id, count(*) AS n,
         count(DISTINCT {'a': event_id, 'b': tenant_id, 'c': device_id, 'd': device_model, 'e': firmware_version,
                         'f': event_timestamp, 'g': signal_strength_dbm, 'h': throughput_mbps_down,
                         'i': throughput_mbps_up, 'j': connected_clients, 'k': cpu_utilization_pct,
                         'l': memory_utilization_pct, 'm': channel_utilization_pct_2g, 'n': channel_utilization_pct_5g,
                         'o': uptime_seconds, 'p': reboot_flag, 'q': error_codes, 'r': geo_region}) AS versions
  FROM telemetry_events WHERE event_id IS NOT NULL GROUP BY tenant_id, event_id
), t AS (
  SELECT tenant_id, count(*) AS rows, count(*) FILTER (WHERE event_id IS NULL) AS null_event_ids
  FROM telemetry_events GROUP BY tenant_id
), kk AS (
  SELECT tenant_id, count(*) AS distinct_events, count(*) FILTER (WHERE n >= 2) AS repeated_events,
         count(*) FILTER (WHERE versions >= 2) AS conflicting_events
  FROM k GROUP BY tenant_id
)
SELECT t.tenant_id, t.rows::BIGINT AS rows, t.null_event_ids::BIGINT AS null_event_ids,
       coalesce(kk.distinct_events, 0)::BIGINT AS distinct_events,
       coalesce(kk.repeated_events, 0)::BIGINT AS repeated_events,
       (t.rows - t.null_event_ids - coalesce(kk.distinct_events, 0))::BIGINT AS extra_rows,
       coalesce(kk.conflicting_events, 0)::BIGINT AS conflicting_events
FROM t LEFT JOIN kk ON kk.tenant_id IS NOT DISTINCT FROM t.tenant_id
