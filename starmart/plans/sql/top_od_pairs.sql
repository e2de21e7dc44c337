WITH survivors AS (SELECT min(src_pos) AS src_pos, file_month, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee FROM trip_records GROUP BY ALL), zones AS (SELECT LocationID, CASE WHEN Borough IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Borough END AS Borough, CASE WHEN Zone IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Zone END AS Zone, CASE WHEN service_zone IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE service_zone END AS service_zone FROM taxi_zones),
pairs AS (SELECT PULocationID, DOLocationID, count(*) AS trips FROM survivors
          WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY trips DESC, PULocationID, DOLocationID) AS INTEGER) AS rank FROM pairs)
SELECT r.rank, r.PULocationID AS pickup_location_id, r.DOLocationID AS dropoff_location_id,
       pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone, r.trips
FROM ranked r LEFT JOIN zones pz ON r.PULocationID = pz.LocationID LEFT JOIN zones dz ON r.DOLocationID = dz.LocationID
WHERE r.rank <= 20
