WITH survivors AS (SELECT min(src_pos) AS src_pos, file_month, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee FROM trip_records GROUP BY ALL)
SELECT src_pos, src_pos AS trip_id, src_pos AS datetime_id, VendorID, RatecodeID AS rate_code_id, store_and_fwd_flag,
       PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, payment_type AS payment_type_id, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee
FROM survivors
