-- Bronze rows ingested on or after 2026-03-18 (14 days before the reporting date); NULL dates kept.
SELECT * FROM telemetry_events WHERE _ingest_date IS NULL OR _ingest_date >= '2026-03-18'
