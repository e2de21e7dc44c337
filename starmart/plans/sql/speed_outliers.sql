WITH survivors AS (SELECT min(src_pos) AS src_pos, file_month, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee FROM trip_records GROUP BY ALL), d AS (
  SELECT src_pos, file_month, trip_distance, epoch_us(tpep_dropoff_datetime - tpep_pickup_datetime) / 60000000.0 AS duration_minutes
  FROM survivors
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND trip_distance IS NOT NULL
    AND tpep_dropoff_datetime > tpep_pickup_datetime)
SELECT src_pos, file_month, trip_distance, duration_minutes, trip_distance / (duration_minutes / 60.0) AS mph
FROM d WHERE trip_distance / (duration_minutes / 60.0) > 100
