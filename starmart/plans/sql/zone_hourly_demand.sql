WITH survivors AS (SELECT min(src_pos) AS src_pos, file_month, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee FROM trip_records GROUP BY ALL)
SELECT PULocationID AS pickup_location_id, date_trunc('hour', tpep_pickup_datetime) AS pickup_hour_start, count(*) AS trips,
       CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passengers
FROM survivors WHERE PULocationID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
GROUP BY 1, 2
