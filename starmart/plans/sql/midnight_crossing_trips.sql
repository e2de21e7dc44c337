WITH survivors AS (SELECT min(src_pos) AS src_pos, file_month, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee FROM trip_records GROUP BY ALL)
SELECT file_month, count(*) AS trips,
  count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
                   AND CAST(tpep_dropoff_datetime AS DATE) > CAST(tpep_pickup_datetime AS DATE)) AS crossing,
  count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
                   AND CAST(tpep_dropoff_datetime AS DATE) - CAST(tpep_pickup_datetime AS DATE) >= 2) AS multi_day
FROM survivors GROUP BY 1
