WITH survivors AS (SELECT min(src_pos) AS src_pos, file_month, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee FROM trip_records GROUP BY ALL), keyed AS (SELECT *, row_number() OVER (ORDER BY src_pos) - 1 AS trip_id FROM survivors)
SELECT trip_id AS datetime_id, tpep_pickup_datetime, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, CAST(day(tpep_pickup_datetime) AS INTEGER) AS pickup_day, CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year, CAST(isodow(tpep_pickup_datetime) - 1 AS INTEGER) AS pickup_weekday, tpep_dropoff_datetime, CAST(hour(tpep_dropoff_datetime) AS INTEGER) AS dropoff_hour, CAST(day(tpep_dropoff_datetime) AS INTEGER) AS dropoff_day, CAST(month(tpep_dropoff_datetime) AS INTEGER) AS dropoff_month, CAST(year(tpep_dropoff_datetime) AS INTEGER) AS dropoff_year, CAST(isodow(tpep_dropoff_datetime) - 1 AS INTEGER) AS dropoff_weekday FROM keyed
