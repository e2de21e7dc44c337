WITH survivors AS (SELECT min(src_pos) AS src_pos, file_month, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee FROM trip_records GROUP BY ALL), p AS (SELECT file_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month FROM survivors WHERE tpep_pickup_datetime IS NOT NULL)
SELECT file_month, pickup_month,
  CAST((CAST(substr(pickup_month, 1, 4) AS INTEGER) * 12 + CAST(substr(pickup_month, 6, 2) AS INTEGER))
     - (CAST(substr(file_month, 1, 4) AS INTEGER) * 12 + CAST(substr(file_month, 6, 2) AS INTEGER)) AS INTEGER) AS months_off,
  count(*) AS trips
FROM p WHERE pickup_month <> file_month GROUP BY 1, 2
