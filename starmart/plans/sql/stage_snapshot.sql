WITH chosen AS (SELECT max(regexp_extract(path, '^landing/yellow_taxi/yellow_tripdata_(\d{4}-(0[1-9]|1[0-2]))\.parquet$', 1)) AS month
  FROM landing_files WHERE regexp_full_match(path, 'landing/yellow_taxi/yellow_tripdata_\d{4}-(0[1-9]|1[0-2])\.parquet')
  AND regexp_extract(path, '^landing/yellow_taxi/yellow_tripdata_(\d{4}-(0[1-9]|1[0-2]))\.parquet$', 1) <= '2023-07')
SELECT t.* FROM trip_records t WHERE t.file_month = (SELECT month FROM chosen)
