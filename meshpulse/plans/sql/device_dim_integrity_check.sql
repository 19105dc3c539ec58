-- Devices breaking the dimension's rules (pairwise overlap is fine for a reference check).
WITH d AS (SELECT row_number() OVER () AS rid, * FROM device_dim),
per AS (
  SELECT tenant_id, device_id,
         count(*) FILTER (WHERE is_current)::BIGINT AS current_rows,
         count(*) FILTER (WHERE valid_to IS NULL)::BIGINT AS open_rows,
         count(*) FILTER (WHERE valid_to < valid_from)::BIGINT AS inverted_rows,
         count(*) FILTER (WHERE device_sk IS DISTINCT FROM sha256(tenant_id || '||' || device_id)
              OR row_hash IS DISTINCT FROM sha256(coalesce(device_model, '') || '||' || coalesce(firmware_version, '') || '||' || coalesce(geo_region, '')))::BIGINT AS bad_hash_rows
  FROM d GROUP BY tenant_id, device_id
),
ov AS (
  SELECT a.tenant_id, a.device_id, count(*)::BIGINT AS overlapping_pairs
  FROM d a JOIN d b ON a.tenant_id = b.tenant_id AND a.device_id = b.device_id AND a.rid < b.rid
  WHERE (a.valid_to IS NULL OR a.valid_to >= a.valid_from) AND (b.valid_to IS NULL OR b.valid_to >= b.valid_from)
    AND (a.valid_to IS NULL OR b.valid_from < a.valid_to) AND (b.valid_to IS NULL OR a.valid_from < b.valid_to)
    AND (a.valid_to IS NULL OR a.valid_to > a.valid_from) AND (b.valid_to IS NULL OR b.valid_to > b.valid_from)
  GROUP BY a.tenant_id, a.device_id
)
SELECT per.tenant_id, per.device_id, current_rows, open_rows, inverted_rows,
       coalesce(overlapping_pairs, 0)::BIGINT AS overlapping_pairs, bad_hash_rows
FROM per LEFT JOIN ov USING (tenant_id, device_id)
WHERE current_rows <> 1 OR inverted_rows > 0 OR coalesce(overlapping_pairs, 0) > 0 OR bad_hash_rows > 0
