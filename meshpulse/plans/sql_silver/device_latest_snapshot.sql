WITH l AS (
  SELECT tenant_id, device_id,
         arg_max((device_model, firmware_version, geo_region, event_timestamp), (event_timestamp, coalesce(event_id, ''))) AS r
  FROM silver GROUP BY tenant_id, device_id
)
SELECT sha256(tenant_id || '||' || device_id) AS device_sk, device_id, tenant_id,
       r[1] AS device_model, r[2] AS firmware_version, r[3] AS geo_region,
       r[4] AS valid_from, NULL::TIMESTAMPTZ AS valid_to, true AS is_current,
       sha256(coalesce(r[1], '') || '||' || coalesce(r[2], '') || '||' || coalesce(r[3], '')) AS row_hash
FROM l
