-- Landing lines of files with no successful bronze batch record.
SELECT l.* FROM landing_lines l
WHERE NOT EXISTS (
  SELECT 1 FROM batch_log b
  WHERE b.layer = 'bronze' AND b.batch_id = l.file_path AND upper(trim(b.status)) = 'SUCCESS'
)
