WITH survivors AS (SELECT min(src_pos) AS src_pos, file_month, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee FROM trip_records GROUP BY ALL), rec AS (SELECT file_month, count(*) AS records FROM trip_records GROUP BY 1),
agg AS (SELECT file_month, count(*) AS trips, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue, avg(trip_distance) AS mean_distance FROM survivors GROUP BY 1)
SELECT r.file_month, r.records, a.trips, r.records - a.trips AS repeated_records, a.revenue, a.mean_distance
FROM rec r JOIN agg a USING (file_month)
