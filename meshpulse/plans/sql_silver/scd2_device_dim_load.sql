-- The stored dimension after merging the latest snapshot of each device in silver.
WITH l AS (
  SELECT tenant_id, device_id,
         arg_max((device_model, firmware_version, geo_region, event_timestamp), (event_timestamp, coalesce(event_id, ''))) AS r
  FROM silver GROUP BY tenant_id, device_id
), s AS (
  SELECT sha256(tenant_id || '||' || device_id) AS device_sk, device_id, tenant_id,
         r[1] AS device_model, r[2] AS firmware_version, r[3] AS geo_region, r[4] AS valid_from,
         sha256(coalesce(r[1], '') || '||' || coalesce(r[2], '') || '||' || coalesce(r[3], '')) AS row_hash
  FROM l
), cur AS (
  SELECT tenant_id, device_id, max(valid_from) AS m FROM device_dim WHERE is_current GROUP BY tenant_id, device_id
), sa AS (
  SELECT s.* FROM s LEFT JOIN cur USING (tenant_id, device_id) WHERE cur.m IS NULL OR s.valid_from > cur.m
), upd AS (
  SELECT d.device_sk, d.device_id, d.tenant_id, d.device_model, d.firmware_version, d.geo_region, d.valid_from,
         CASE WHEN d.is_current AND sa.row_hash IS NOT NULL AND d.row_hash <> sa.row_hash THEN sa.valid_from ELSE d.valid_to END AS valid_to,
         CASE WHEN d.is_current AND sa.row_hash IS NOT NULL AND d.row_hash <> sa.row_hash THEN false ELSE d.is_current END AS is_current,
         d.row_hash
  FROM device_dim d LEFT JOIN sa ON sa.tenant_id = d.tenant_id AND sa.device_id = d.device_id
), ins AS (
  SELECT device_sk, device_id, tenant_id, device_model, firmware_version, geo_region, valid_from,
         NULL::TIMESTAMPTZ AS valid_to, true AS is_current, row_hash
  FROM sa WHERE NOT EXISTS (
    SELECT 1 FROM device_dim d WHERE d.is_current AND d.tenant_id = sa.tenant_id AND d.device_id = sa.device_id AND d.row_hash = sa.row_hash)
)
SELECT * FROM upd UNION ALL SELECT * FROM ins
