WITH m AS (
  SELECT s.event_id, s.tenant_id, s.device_id, s.event_timestamp, s._source_ingest_ts,
         d.device_sk, d.device_model AS dim_device_model, d.firmware_version AS dim_firmware_version,
         d.geo_region AS dim_geo_region, d.valid_from AS version_valid_from,
         row_number() OVER (PARTITION BY s.tenant_id, s.event_id, s._source_ingest_ts, s.device_id, s.event_timestamp
                            ORDER BY d.valid_from DESC NULLS LAST, d.row_hash DESC NULLS LAST, d.device_sk DESC NULLS LAST) AS rn
  FROM silver s LEFT JOIN device_dim d
    ON d.tenant_id = s.tenant_id AND d.device_id = s.device_id
   AND d.valid_from <= s.event_timestamp AND (d.valid_to IS NULL OR s.event_timestamp < d.valid_to)
)
SELECT event_id, tenant_id, device_id, event_timestamp, device_sk, dim_device_model, dim_firmware_version,
       dim_geo_region, version_valid_from
FROM m WHERE rn = 1
