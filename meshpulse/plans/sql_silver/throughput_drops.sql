WITH daily AS (
  SELECT tenant_id, device_id, event_date, avg(throughput_mbps_down) AS v FROM silver GROUP BY ALL
), levels AS (
  SELECT d.tenant_id, d.device_id, d.event_date, d.v, avg(b.v) AS baseline_mbps
  FROM daily d JOIN daily b
    ON b.tenant_id = d.tenant_id AND b.device_id = d.device_id
   AND b.event_date::DATE BETWEEN d.event_date::DATE - 7 AND d.event_date::DATE - 1
  GROUP BY ALL
)
SELECT tenant_id, device_id, event_date, v AS avg_throughput_down_mbps, baseline_mbps, v / baseline_mbps AS ratio
FROM levels WHERE v < baseline_mbps / 2
