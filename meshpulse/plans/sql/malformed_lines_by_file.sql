-- Blank, unreadable and clean lines per landing file, typed by JSON type.
WITH l AS (
  SELECT DISTINCT ON (file_path, line_no) file_path, line_no, arrived_at, line FROM landing_lines
), p AS (
  SELECT file_path, arrived_at, line, regexp_matches(line, '^\s*$') AS blank, try(json(line)) AS j FROM l
), t AS (
  SELECT *, j IS NOT NULL AND json_type(j) = 'OBJECT' AS obj FROM p
), f AS (
  SELECT file_path, arrived_at, blank,
    NOT obj
    OR list_bool_or([
         coalesce(json_type(j, '$.' || s) NOT IN ('VARCHAR', 'NULL'), false)
         FOR s IN ['event_id', 'tenant_id', 'device_id', 'device_model', 'firmware_version', 'geo_region']])
    OR list_bool_or([
         coalesce(json_type(j, '$.' || s) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'NULL'), false)
         FOR s IN ['throughput_mbps_down', 'throughput_mbps_up', 'cpu_utilization_pct', 'memory_utilization_pct',
                   'channel_utilization_pct_2g', 'channel_utilization_pct_5g']])
    OR coalesce(json_type(j, '$.signal_strength_dbm') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
                OR (json_type(j, '$.signal_strength_dbm') IN ('BIGINT', 'UBIGINT')
                    AND try_cast(j->>'$.signal_strength_dbm' AS INTEGER) IS NULL), false)
    OR coalesce(json_type(j, '$.connected_clients') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
                OR (json_type(j, '$.connected_clients') IN ('BIGINT', 'UBIGINT')
                    AND try_cast(j->>'$.connected_clients' AS INTEGER) IS NULL), false)
    OR coalesce(json_type(j, '$.uptime_seconds') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
    OR coalesce(json_type(j, '$.reboot_flag') NOT IN ('BOOLEAN', 'NULL'), false)
    OR coalesce(json_type(j, '$.error_codes') NOT IN ('ARRAY', 'NULL')
                OR (json_type(j, '$.error_codes') = 'ARRAY'
                    AND list_bool_or([coalesce(t NOT IN ('VARCHAR', 'NULL'), false) FOR t IN json_type(j->'$.error_codes', '$[*]')])), false)
    OR coalesce(json_type(j, '$.event_timestamp') NOT IN ('VARCHAR', 'NULL')
                OR (json_type(j, '$.event_timestamp') = 'VARCHAR'
                    AND try_cast(j->>'$.event_timestamp' AS TIMESTAMPTZ) IS NULL), false) AS corrupt
  FROM t
)
SELECT file_path, min(arrived_at) AS arrived_at, count(*)::BIGINT AS line_count,
       count(*) FILTER (WHERE blank)::BIGINT AS blank_lines,
       count(*) FILTER (WHERE NOT blank AND coalesce(corrupt, true))::BIGINT AS corrupt_lines,
       (count(*) - count(*) FILTER (WHERE blank) - count(*) FILTER (WHERE NOT blank AND coalesce(corrupt, true)))::BIGINT AS clean_lines
FROM f GROUP BY file_path
