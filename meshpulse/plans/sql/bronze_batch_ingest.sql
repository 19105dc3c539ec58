-- Landing lines of files without a successful bronze record, typed by JSON type, with ingest stamps.
WITH l AS (
  SELECT DISTINCT ON (file_path, line_no) file_path, line_no, arrived_at, line FROM landing_lines
)
, todo AS (
  SELECT * FROM l WHERE NOT EXISTS (
    SELECT 1 FROM batch_log b
    WHERE b.layer = 'bronze' AND b.batch_id = l.file_path AND upper(trim(b.status)) = 'SUCCESS')
)
, p AS (
  SELECT file_path, arrived_at, line, try(json(line)) AS j FROM todo WHERE NOT regexp_matches(line, '^\s*$')
), o AS (
  SELECT *, coalesce(j IS NOT NULL AND json_type(j) = 'OBJECT', false) AS obj FROM p
)
SELECT
  CASE WHEN obj AND json_type(j, '$.event_id') = 'VARCHAR' THEN j->>'$.event_id' END AS event_id,
  coalesce(nullif(regexp_extract(file_path, '/tenant_id=([^/]+)/', 1), ''), CASE WHEN obj AND json_type(j, '$.tenant_id') = 'VARCHAR' THEN j->>'$.tenant_id' END) AS tenant_id,
  CASE WHEN obj AND json_type(j, '$.device_id') = 'VARCHAR' THEN j->>'$.device_id' END AS device_id,
  CASE WHEN obj AND json_type(j, '$.device_model') = 'VARCHAR' THEN j->>'$.device_model' END AS device_model,
  CASE WHEN obj AND json_type(j, '$.firmware_version') = 'VARCHAR' THEN j->>'$.firmware_version' END AS firmware_version,
  CASE WHEN obj AND (json_type(j, '$.event_timestamp') = 'VARCHAR' AND try_cast(j->>'$.event_timestamp' AS TIMESTAMPTZ) IS NOT NULL) THEN CASE WHEN regexp_matches(j->>'$.event_timestamp', '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN try_cast(j->>'$.event_timestamp' AS TIMESTAMPTZ) ELSE timezone('UTC', try_cast(j->>'$.event_timestamp' AS TIMESTAMP)) END END AS event_timestamp,
  CASE WHEN obj AND (json_type(j, '$.signal_strength_dbm') IN ('BIGINT', 'UBIGINT') AND try_cast(j->>'$.signal_strength_dbm' AS INTEGER) IS NOT NULL) THEN try_cast(j->>'$.signal_strength_dbm' AS INTEGER) END AS signal_strength_dbm,
  CASE WHEN obj AND json_type(j, '$.throughput_mbps_down') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN try_cast(j->>'$.throughput_mbps_down' AS DOUBLE) END AS throughput_mbps_down,
  CASE WHEN obj AND json_type(j, '$.throughput_mbps_up') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN try_cast(j->>'$.throughput_mbps_up' AS DOUBLE) END AS throughput_mbps_up,
  CASE WHEN obj AND (json_type(j, '$.connected_clients') IN ('BIGINT', 'UBIGINT') AND try_cast(j->>'$.connected_clients' AS INTEGER) IS NOT NULL) THEN try_cast(j->>'$.connected_clients' AS INTEGER) END AS connected_clients,
  CASE WHEN obj AND json_type(j, '$.cpu_utilization_pct') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN try_cast(j->>'$.cpu_utilization_pct' AS DOUBLE) END AS cpu_utilization_pct,
  CASE WHEN obj AND json_type(j, '$.memory_utilization_pct') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN try_cast(j->>'$.memory_utilization_pct' AS DOUBLE) END AS memory_utilization_pct,
  CASE WHEN obj AND json_type(j, '$.channel_utilization_pct_2g') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN try_cast(j->>'$.channel_utilization_pct_2g' AS DOUBLE) END AS channel_utilization_pct_2g,
  CASE WHEN obj AND json_type(j, '$.channel_utilization_pct_5g') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN try_cast(j->>'$.channel_utilization_pct_5g' AS DOUBLE) END AS channel_utilization_pct_5g,
  CASE WHEN obj AND (json_type(j, '$.uptime_seconds') IN ('BIGINT', 'UBIGINT') AND try_cast(j->>'$.uptime_seconds' AS BIGINT) IS NOT NULL) THEN try_cast(j->>'$.uptime_seconds' AS BIGINT) END AS uptime_seconds,
  CASE WHEN obj AND json_type(j, '$.reboot_flag') = 'BOOLEAN' THEN try_cast(j->>'$.reboot_flag' AS BOOLEAN) END AS reboot_flag,
  CASE WHEN obj AND (json_type(j, '$.error_codes') = 'ARRAY' AND NOT coalesce(list_bool_or([coalesce(x NOT IN ('VARCHAR', 'NULL'), false) FOR x IN json_type(j->'$.error_codes', '$[*]')]), false)) THEN from_json(j->'$.error_codes', '["VARCHAR"]') END AS error_codes,
  CASE WHEN obj AND json_type(j, '$.geo_region') = 'VARCHAR' THEN j->>'$.geo_region' END AS geo_region,
  CASE WHEN NOT obj OR (coalesce(json_type(j, '$.event_id') NOT IN ('NULL'), false) AND NOT coalesce(json_type(j, '$.event_id') = 'VARCHAR', false)) OR (coalesce(json_type(j, '$.tenant_id') NOT IN ('NULL'), false) AND NOT coalesce(json_type(j, '$.tenant_id') = 'VARCHAR', false)) OR (coalesce(json_type(j, '$.device_id') NOT IN ('NULL'), false) AND NOT coalesce(json_type(j, '$.device_id') = 'VARCHAR', false)) OR (coalesce(json_type(j, '$.device_model') NOT IN ('NULL'), false) AND NOT coalesce(json_type(j, '$.device_model') = 'VARCHAR', false)) OR (coalesce(json_type(j, '$.firmware_version') NOT IN ('NULL'), false) AND NOT coalesce(json_type(j, '$.firmware_version') = 'VARCHAR', false)) OR (coalesce(json_type(j, '$.event_timestamp') NOT IN ('NULL'), false) AND NOT coalesce((json_type(j, '$.event_timestamp') = 'VARCHAR' AND try_cast(j->>'$.event_timestamp' AS TIMESTAMPTZ) IS NOT NULL), false)) OR (coalesce(json_type(j, '$.signal_strength_dbm') NOT IN ('NULL'), false) AND NOT coalesce((json_type(j, '$.signal_strength_dbm') IN ('BIGINT', 'UBIGINT') AND try_cast(j->>'$.signal_strength_dbm' AS INTEGER) IS NOT NULL), false)) OR (coalesce(json_type(j, '$.throughput_mbps_down') NOT IN ('NULL'), false) AND NOT coalesce(json_type(j, '$.throughput_mbps_down') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)) OR (coalesce(json_type(j, '$.throughput_mbps_up') NOT IN ('NULL'), false) AND NOT coalesce(json_type(j, '$.throughput_mbps_up') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)) OR (coalesce(json_type(j, '$.connected_clients') NOT IN ('NULL'), false) AND NOT coalesce((json_type(j, '$.connected_clients') IN ('BIGINT', 'UBIGINT') AND try_cast(j->>'$.connected_clients' AS INTEGER) IS NOT NULL), false)) OR (coalesce(json_type(j, '$.cpu_utilization_pct') NOT IN ('NULL'), false) AND NOT coalesce(json_type(j, '$.cpu_utilization_pct') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)) OR (coalesce(json_type(j, '$.memory_utilization_pct') NOT IN ('NULL'), false) AND NOT coalesce(json_type(j, '$.memory_utilization_pct') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)) OR (coalesce(json_type(j, '$.channel_utilization_pct_2g') NOT IN ('NULL'), false) AND NOT coalesce(json_type(j, '$.channel_utilization_pct_2g') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)) OR (coalesce(json_type(j, '$.channel_utilization_pct_5g') NOT IN ('NULL'), false) AND NOT coalesce(json_type(j, '$.channel_utilization_pct_5g') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)) OR (coalesce(json_type(j, '$.uptime_seconds') NOT IN ('NULL'), false) AND NOT coalesce((json_type(j, '$.uptime_seconds') IN ('BIGINT', 'UBIGINT') AND try_cast(j->>'$.uptime_seconds' AS BIGINT) IS NOT NULL), false)) OR (coalesce(json_type(j, '$.reboot_flag') NOT IN ('NULL'), false) AND NOT coalesce(json_type(j, '$.reboot_flag') = 'BOOLEAN', false)) OR (coalesce(json_type(j, '$.error_codes') NOT IN ('NULL'), false) AND NOT coalesce((json_type(j, '$.error_codes') = 'ARRAY' AND NOT coalesce(list_bool_or([coalesce(x NOT IN ('VARCHAR', 'NULL'), false) FOR x IN json_type(j->'$.error_codes', '$[*]')]), false)), false)) OR (coalesce(json_type(j, '$.geo_region') NOT IN ('NULL'), false) AND NOT coalesce(json_type(j, '$.geo_region') = 'VARCHAR', false)) THEN line END AS _corrupt_record,
  arrived_at AS _ingest_timestamp,
  file_path AS _source_file,
  strftime(timezone('UTC', arrived_at), '%Y-%m-%d') AS _ingest_date
FROM o
