WITH survivors AS (SELECT min(src_pos) AS src_pos, file_month, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee FROM trip_records GROUP BY ALL), daily AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
  FROM survivors WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1)
SELECT a.pickup_date, a.revenue, CAST(sum(b.revenue) AS DECIMAL(18,2)) AS revenue_7d, CAST(sum(b.trips) AS BIGINT) AS trips_7d
FROM daily a JOIN daily b ON b.pickup_date BETWEEN a.pickup_date - 6 AND a.pickup_date
GROUP BY a.pickup_date, a.revenue
