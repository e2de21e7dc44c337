WITH legacy_ts AS (SELECT *, CASE WHEN tpep_pickup_datetime IS NULL OR tpep_pickup_datetime = '' THEN NULL WHEN regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_strptime(replace(substr(tpep_pickup_datetime, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(rpad(regexp_extract(tpep_pickup_datetime, '\.(\d{1,6})$', 1), 6, '0') AS BIGINT)) END AS pu_ts, CASE WHEN tpep_dropoff_datetime IS NULL OR tpep_dropoff_datetime = '' THEN NULL WHEN regexp_full_match(tpep_dropoff_datetime, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_strptime(replace(substr(tpep_dropoff_datetime, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(rpad(regexp_extract(tpep_dropoff_datetime, '\.(\d{1,6})$', 1), 6, '0') AS BIGINT)) END AS do_ts FROM trip_records_legacy),
legacy_flags AS (SELECT *, (tpep_pickup_datetime IS NULL OR tpep_pickup_datetime = '' OR pu_ts IS NOT NULL) AS pu_ok, (tpep_dropoff_datetime IS NULL OR tpep_dropoff_datetime = '' OR do_ts IS NOT NULL) AS do_ok FROM legacy_ts),
conformed AS (SELECT src_pos, file_month, CAST(VendorID AS INTEGER) AS VendorID, pu_ts AS tpep_pickup_datetime, do_ts AS tpep_dropoff_datetime,
  TRY_CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance,
  TRY_CAST(RatecodeID AS BIGINT) AS RatecodeID, store_and_fwd_flag,
  CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID, payment_type, fare_amount, extra, mta_tax,
  tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
  CASE WHEN isfinite(airport_fee) OR isinf(airport_fee) THEN airport_fee END AS Airport_fee
  FROM legacy_flags WHERE pu_ok AND do_ok), legacy_survivors AS (SELECT min(src_pos) AS src_pos, file_month, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee FROM conformed GROUP BY ALL),
cur_m AS (SELECT DISTINCT regexp_extract(path, '^landing/yellow_taxi/yellow_tripdata_(\d{4}-(0[1-9]|1[0-2]))\.parquet$', 1) AS m FROM landing_files
  WHERE regexp_full_match(path, 'landing/yellow_taxi/yellow_tripdata_\d{4}-(0[1-9]|1[0-2])\.parquet')),
old_m AS (SELECT DISTINCT regexp_extract(path, '^landing/yellow_taxi_v1/yellow_tripdata_(\d{4}-(0[1-9]|1[0-2]))\.parquet$', 1) AS m FROM landing_files
  WHERE regexp_full_match(path, 'landing/yellow_taxi_v1/yellow_tripdata_\d{4}-(0[1-9]|1[0-2])\.parquet') AND m NOT IN (SELECT m FROM cur_m)),
cur_read AS (SELECT file_month, count(*) AS n FROM trip_records GROUP BY 1),
cur_loaded AS (SELECT file_month, count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (src_pos) FROM trip_records) GROUP BY 1),
old_read AS (SELECT file_month, count(*) AS n, count(*) FILTER (WHERE NOT (pu_ok AND do_ok)) AS q FROM legacy_flags GROUP BY 1),
old_loaded AS (SELECT file_month, count(*) AS n FROM legacy_survivors GROUP BY 1)
SELECT m AS file_month, coalesce(r.n, 0) AS rows_read, CAST(0 AS BIGINT) AS rows_quarantined, coalesce(l.n, 0) AS trips_loaded
FROM cur_m LEFT JOIN cur_read r ON r.file_month = m LEFT JOIN cur_loaded l ON l.file_month = m
UNION ALL
SELECT m, coalesce(r.n, 0), coalesce(r.q, 0), coalesce(l.n, 0)
FROM old_m LEFT JOIN old_read r ON r.file_month = m LEFT JOIN old_loaded l ON l.file_month = m
