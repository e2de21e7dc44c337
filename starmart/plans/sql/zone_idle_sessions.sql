WITH survivors AS (SELECT min(src_pos) AS src_pos, file_month, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee FROM trip_records GROUP BY ALL), p AS (SELECT PULocationID, tpep_pickup_datetime AS t FROM survivors WHERE PULocationID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
      FROM p WINDOW w AS (PARTITION BY PULocationID ORDER BY t)),
s AS (SELECT *, sum(new) OVER (PARTITION BY PULocationID ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT PULocationID AS pickup_location_id, min(t) AS session_start, max(t) AS session_end, count(*) AS trips FROM s GROUP BY PULocationID, sid
