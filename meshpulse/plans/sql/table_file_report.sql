-- Files, bytes and size per lake table, observed at the reporting instant.
SELECT table_name,
       count(*)::BIGINT AS num_files,
       sum(size_bytes)::BIGINT AS size_bytes,
       max(modified_at) AS last_modified,
       TIMESTAMPTZ '2026-04-01 00:00:00+00' AS observed_at,
       round((sum(size_bytes) / 1073741824.0)::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS size_gb
FROM file_listing GROUP BY table_name
