-- Latest record per batch and layer, with the number of attempts.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, layer ORDER BY logged_at DESC, log_id DESC) AS rn,
         count(DISTINCT started_at) OVER (PARTITION BY batch_id, layer) AS attempts
  FROM batch_log
)
SELECT batch_id, layer, tenant_id, upper(trim(status)) AS status, row_count, started_at, completed_at,
       duration_ms, substring(error_message, 1, 1000) AS error_message, attempts::BIGINT AS attempts
FROM ranked WHERE rn = 1
