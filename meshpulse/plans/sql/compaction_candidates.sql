-- Partitions with two or more files below 128 MB.
WITH f AS (
  SELECT table_name, size_bytes,
         coalesce(regexp_extract(regexp_replace(file_path, '/[^/]*$', ''),
                                 '(^|/)([^/=]+=[^/]*(/[^/]*)*)$', 2), '') AS partition
  FROM file_listing
)
SELECT table_name, partition,
       count(*) FILTER (WHERE size_bytes < 134217728)::BIGINT AS small_files,
       coalesce(sum(size_bytes) FILTER (WHERE size_bytes < 134217728), 0)::BIGINT AS small_bytes,
       count(*)::BIGINT AS total_files,
       sum(size_bytes)::BIGINT AS total_bytes
FROM f GROUP BY table_name, partition
HAVING count(*) FILTER (WHERE size_bytes < 134217728) >= 2
