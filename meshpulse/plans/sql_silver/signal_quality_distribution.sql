SELECT tenant_id, signal_quality_bucket, count(*)::BIGINT AS count
FROM silver WHERE event_date >= '2026-03-25' GROUP BY tenant_id, signal_quality_bucket
