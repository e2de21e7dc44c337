WITH survivors AS (SELECT min(src_pos) AS src_pos, file_month, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee FROM trip_records GROUP BY ALL), zones AS (SELECT LocationID, CASE WHEN Borough IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Borough END AS Borough, CASE WHEN Zone IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Zone END AS Zone, CASE WHEN service_zone IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE service_zone END AS service_zone FROM taxi_zones)
SELECT PULocationID AS pickup_location_id, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips,
       avg(total_amount) AS mean_total, CAST(SUM(CAST(Airport_fee AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS airport_fees
FROM survivors
WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IN (SELECT LocationID FROM zones WHERE service_zone = 'Airports')
GROUP BY 1, 2
