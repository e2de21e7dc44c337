WITH chosen AS (SELECT max(regexp_extract(path, '^landing/yellow_taxi/yellow_tripdata_(\d{4}-(0[1-9]|1[0-2]))\.parquet$', 1)) AS month
  FROM landing_files WHERE regexp_full_match(path, 'landing/yellow_taxi/yellow_tripdata_\d{4}-(0[1-9]|1[0-2])\.parquet')
  AND regexp_extract(path, '^landing/yellow_taxi/yellow_tripdata_(\d{4}-(0[1-9]|1[0-2]))\.parquet$', 1) <= '2023-07'), month_rows AS (SELECT * FROM trip_records WHERE file_month = (SELECT month FROM chosen)),
survivors AS (SELECT DISTINCT * EXCLUDE (src_pos) FROM month_rows)
SELECT table_name, row_count FROM (
  SELECT 1 AS o, 'datetime_dim' AS table_name, (SELECT count(*) FROM survivors) AS row_count
  UNION ALL SELECT 2, 'rate_code_dim', (SELECT count(*) FROM (SELECT DISTINCT RatecodeID FROM month_rows))
  UNION ALL SELECT 3, 'pickup_location_dim', (SELECT count(*) FROM (SELECT DISTINCT PULocationID FROM month_rows))
  UNION ALL SELECT 4, 'dropoff_location_dim', (SELECT count(*) FROM (SELECT DISTINCT DOLocationID FROM month_rows))
  UNION ALL SELECT 5, 'payment_type_dim', (SELECT count(*) FROM (SELECT DISTINCT payment_type FROM month_rows))
  UNION ALL SELECT 6, 'fact_table', (SELECT count(*) FROM survivors))
