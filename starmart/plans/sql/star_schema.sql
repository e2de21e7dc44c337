WITH survivors AS (SELECT min(src_pos) AS src_pos, file_month, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee FROM trip_records GROUP BY ALL), keyed AS (SELECT *, row_number() OVER (ORDER BY src_pos) - 1 AS trip_id FROM survivors), zones AS (SELECT LocationID, CASE WHEN Borough IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Borough END AS Borough, CASE WHEN Zone IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Zone END AS Zone, CASE WHEN service_zone IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE service_zone END AS service_zone FROM taxi_zones)
SELECT trip_id, VendorID, tpep_pickup_datetime, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, CAST(day(tpep_pickup_datetime) AS INTEGER) AS pickup_day, CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year, CAST(isodow(tpep_pickup_datetime) - 1 AS INTEGER) AS pickup_weekday, tpep_dropoff_datetime, CAST(hour(tpep_dropoff_datetime) AS INTEGER) AS dropoff_hour, CAST(day(tpep_dropoff_datetime) AS INTEGER) AS dropoff_day, CAST(month(tpep_dropoff_datetime) AS INTEGER) AS dropoff_month, CAST(year(tpep_dropoff_datetime) AS INTEGER) AS dropoff_year, CAST(isodow(tpep_dropoff_datetime) - 1 AS INTEGER) AS dropoff_weekday,
       RatecodeID AS rate_code_id, CASE RatecodeID WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark' WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride' WHEN 99 THEN 'Unknown' END AS rate_code_name, store_and_fwd_flag,
       PULocationID AS pickup_location_id, pz.Borough AS pickup_location_borough, pz.Zone AS pickup_location_zone,
       DOLocationID AS dropoff_location_id, dz.Borough AS dropoff_location_borough, dz.Zone AS dropoff_location_zone,
       payment_type AS payment_type_id, CASE payment_type WHEN 0 THEN 'Unknown' WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END AS payment_type_name, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee
FROM keyed LEFT JOIN zones pz ON keyed.PULocationID = pz.LocationID LEFT JOIN zones dz ON keyed.DOLocationID = dz.LocationID
