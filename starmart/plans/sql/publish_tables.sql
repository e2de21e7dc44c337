WITH survivors AS (SELECT min(src_pos) AS src_pos, file_month, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee FROM trip_records GROUP BY ALL)
SELECT table_name, row_count FROM (
  SELECT 1 AS o, 'datetime_dim' AS table_name, (SELECT count(*) FROM survivors) AS row_count
  UNION ALL SELECT 2, 'rate_code_dim', (SELECT count(*) FROM (SELECT DISTINCT RatecodeID FROM trip_records))
  UNION ALL SELECT 3, 'pickup_location_dim', (SELECT count(*) FROM (SELECT DISTINCT PULocationID FROM trip_records))
  UNION ALL SELECT 4, 'dropoff_location_dim', (SELECT count(*) FROM (SELECT DISTINCT DOLocationID FROM trip_records))
  UNION ALL SELECT 5, 'payment_type_dim', (SELECT count(*) FROM (SELECT DISTINCT payment_type FROM trip_records))
  UNION ALL SELECT 6, 'fact_table', (SELECT count(*) FROM survivors))
