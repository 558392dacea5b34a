-- Top-level .csv files (any case) of /landing/uploads/, not template.csv.
SELECT path, length, modification_time FROM upload_files
WHERE starts_with(path, '/landing/uploads/')
  AND strpos(substr(path, length('/landing/uploads/') + 1), '/') = 0
  AND ends_with(lower(path), '.csv')
  AND substr(path, length('/landing/uploads/') + 1) <> 'template.csv'
