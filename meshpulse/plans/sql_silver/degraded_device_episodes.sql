WITH dh AS (
  SELECT tenant_id, device_id, date_trunc('hour', event_timestamp) AS h,
         sum(health_score::DECIMAL(38, 12)) < 70 * count(*) AS degraded, avg(health_score::DECIMAL(38, 12)) AS m
  FROM silver GROUP BY ALL
), keyed AS (
  SELECT d.*, (SELECT min(n.h) FROM dh n WHERE n.tenant_id = d.tenant_id AND n.device_id = d.device_id
               AND NOT n.degraded AND n.h > d.h) AS recovered_at
  FROM dh d WHERE degraded
)
SELECT tenant_id, device_id, min(h) AS started_at, max(h) AS last_degraded_at, recovered_at,
       count(*) AS degraded_hours, min(m)::DOUBLE AS min_health_score
FROM keyed GROUP BY tenant_id, device_id, recovered_at
