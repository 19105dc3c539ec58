SELECT tenant_id, device_id, max(event_timestamp) AS latest_event_ts,
       arg_max(device_model, (event_timestamp, coalesce(event_id, ''))) FILTER (WHERE device_model IS NOT NULL) AS device_model,
       arg_max(firmware_version, (event_timestamp, coalesce(event_id, ''))) FILTER (WHERE firmware_version IS NOT NULL) AS firmware_version,
       arg_max(geo_region, (event_timestamp, coalesce(event_id, ''))) FILTER (WHERE geo_region IS NOT NULL) AS geo_region
FROM silver GROUP BY tenant_id, device_id
