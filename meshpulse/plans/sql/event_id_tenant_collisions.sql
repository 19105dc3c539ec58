-- Event ids delivered under two or more distinct tenant values.
SELECT event_id,
       count(DISTINCT tenant_id)::BIGINT AS tenant_count,
       list_sort(list(DISTINCT tenant_id)) AS tenants,
       count(*)::BIGINT AS rows
FROM telemetry_events
WHERE event_id IS NOT NULL AND tenant_id IS NOT NULL
GROUP BY event_id
HAVING count(DISTINCT tenant_id) >= 2
