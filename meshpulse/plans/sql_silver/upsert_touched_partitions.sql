-- Partitions rewritten by upserting the rows ingested from 2026-03-25 into silver built from earlier rows.
WITH t_all AS (SELECT * FROM enriched WHERE _source_ingest_ts < TIMESTAMPTZ '2026-03-25 00:00:00+00'),
b_all AS (SELECT * FROM enriched WHERE _source_ingest_ts >= TIMESTAMPTZ '2026-03-25 00:00:00+00'),
t AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY tenant_id, event_id ORDER BY _source_ingest_ts DESC) AS rn
                               FROM t_all WHERE event_id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT DISTINCT * FROM t_all WHERE event_id IS NULL
),
b AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY tenant_id, event_id ORDER BY _source_ingest_ts DESC) AS rn
                               FROM b_all WHERE event_id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT DISTINCT * FROM b_all WHERE event_id IS NULL
),
m AS (
  SELECT b.event_date, b.tenant_id, t.event_date AS old_date, t.event_id IS NOT NULL AS replacing
  FROM b LEFT JOIN t ON b.event_id IS NOT NULL AND t.tenant_id = b.tenant_id AND t.event_id = b.event_id
),
ins AS (
  SELECT event_date, tenant_id, count(*) FILTER (WHERE NOT replacing) AS inserted,
         count(*) FILTER (WHERE replacing) AS replacing
  FROM m GROUP BY event_date, tenant_id
),
mv AS (
  SELECT old_date AS event_date, tenant_id, count(*) AS moved_out
  FROM m WHERE replacing AND old_date <> event_date GROUP BY old_date, tenant_id
),
touched AS (
  SELECT event_date, tenant_id FROM m UNION SELECT old_date, tenant_id FROM m WHERE replacing
),
t_left AS (
  SELECT event_date, tenant_id, count(*) AS n FROM t
  WHERE event_id IS NULL OR NOT EXISTS (SELECT 1 FROM b WHERE b.tenant_id = t.tenant_id AND b.event_id = t.event_id)
  GROUP BY event_date, tenant_id
),
b_n AS (SELECT event_date, tenant_id, count(*) AS n FROM b GROUP BY event_date, tenant_id)
SELECT x.event_date, x.tenant_id,
       coalesce(ins.inserted, 0)::BIGINT AS inserted, coalesce(ins.replacing, 0)::BIGINT AS replacing,
       coalesce(mv.moved_out, 0)::BIGINT AS moved_out,
       (coalesce(t_left.n, 0) + coalesce(b_n.n, 0))::BIGINT AS rows_after
FROM touched x
LEFT JOIN ins USING (event_date, tenant_id)
LEFT JOIN mv USING (event_date, tenant_id)
LEFT JOIN t_left USING (event_date, tenant_id)
LEFT JOIN b_n USING (event_date, tenant_id)
