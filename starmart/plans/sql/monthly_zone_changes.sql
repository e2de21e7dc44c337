WITH used AS (
  SELECT DISTINCT file_month, location_id FROM (
    SELECT file_month, PULocationID AS location_id FROM trip_records UNION ALL SELECT file_month, DOLocationID FROM trip_records)
  WHERE location_id IS NOT NULL),
months AS (SELECT file_month, lag(file_month) OVER (ORDER BY file_month) AS prev_month FROM (SELECT DISTINCT file_month FROM trip_records))
SELECT m.file_month, 'appeared' AS change, CAST(u.location_id AS INTEGER) AS location_id
FROM months m JOIN used u ON u.file_month = m.file_month
WHERE m.prev_month IS NOT NULL AND NOT EXISTS (SELECT 1 FROM used p WHERE p.file_month = m.prev_month AND p.location_id = u.location_id)
UNION ALL
SELECT m.file_month, 'disappeared', CAST(p.location_id AS INTEGER)
FROM months m JOIN used p ON p.file_month = m.prev_month
WHERE NOT EXISTS (SELECT 1 FROM used u WHERE u.file_month = m.file_month AND u.location_id = p.location_id)
