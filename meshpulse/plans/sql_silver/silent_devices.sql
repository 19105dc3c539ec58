WITH cur AS (
  SELECT tenant_id, device_id, device_model, firmware_version, geo_region
  FROM device_dim WHERE is_current
  QUALIFY row_number() OVER (PARTITION BY tenant_id, device_id ORDER BY valid_from DESC, row_hash DESC) = 1
), last AS (
  SELECT tenant_id, device_id, max(event_timestamp) AS last_event_ts FROM silver GROUP BY ALL
)
SELECT cur.*, last_event_ts,
       floor((epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us(last_event_ts)) / 86400000000)::INTEGER AS days_silent
FROM cur LEFT JOIN last USING (tenant_id, device_id)
WHERE last_event_ts IS NULL OR last_event_ts < TIMESTAMPTZ '2026-03-30 00:00:00+00'
