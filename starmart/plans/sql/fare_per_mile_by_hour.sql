WITH survivors AS (SELECT min(src_pos) AS src_pos, file_month, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee FROM trip_records GROUP BY ALL),
zones AS (SELECT LocationID, CASE WHEN Borough IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Borough END AS Borough FROM taxi_zones),
t AS (SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, z.Borough AS pickup_borough, fare_amount / trip_distance AS fare_per_mile
      FROM survivors s LEFT JOIN zones z ON s.PULocationID = z.LocationID
      WHERE tpep_pickup_datetime IS NOT NULL AND trip_distance > 0 AND fare_amount > 0)
SELECT pickup_hour, pickup_borough, count(*) AS trips, quantile_disc(fare_per_mile, 0.5) AS median_fare_per_mile FROM t GROUP BY 1, 2
