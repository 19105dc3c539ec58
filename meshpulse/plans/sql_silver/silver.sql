-- Silver rows from one load of all bronze: the latest delivery per (tenant_id, event_id)
-- of the enriched rows, identical NULL-id rows once. Registered as the view "silver".
WITH keyed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, event_id ORDER BY _source_ingest_ts DESC) AS rn
    FROM enriched WHERE event_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT * FROM keyed
UNION ALL
SELECT DISTINCT * FROM enriched WHERE event_id IS NULL
