-- Replacement silver rows for event dates 2026-03-10 to 2026-03-12, all tenants.
WITH scoped AS (SELECT * FROM enriched WHERE event_date BETWEEN '2026-03-10' AND '2026-03-12')
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, event_id ORDER BY _source_ingest_ts DESC) AS rn
  FROM scoped WHERE event_id IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT DISTINCT * FROM scoped WHERE event_id IS NULL
