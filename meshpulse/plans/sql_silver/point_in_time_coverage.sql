-- Per tenant: silver events and those with no dimension version valid at their time.
WITH m AS (
  SELECT s.tenant_id,
         EXISTS (SELECT 1 FROM device_dim d
                 WHERE d.tenant_id = s.tenant_id AND d.device_id = s.device_id
                   AND d.valid_from <= s.event_timestamp
                   AND (d.valid_to IS NULL OR s.event_timestamp < d.valid_to)) AS hit
  FROM silver s
)
SELECT tenant_id, count(*)::BIGINT AS events, count(*) FILTER (WHERE NOT hit)::BIGINT AS unmatched_events,
       round((100.0 * count(*) FILTER (WHERE NOT hit) / count(*))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS unmatched_pct
FROM m GROUP BY tenant_id
