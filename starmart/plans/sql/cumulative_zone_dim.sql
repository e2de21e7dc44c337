WITH legacy_ts AS (SELECT *, CASE WHEN tpep_pickup_datetime IS NULL OR tpep_pickup_datetime = '' THEN NULL WHEN regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_strptime(replace(substr(tpep_pickup_datetime, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(rpad(regexp_extract(tpep_pickup_datetime, '\.(\d{1,6})$', 1), 6, '0') AS BIGINT)) END AS pu_ts, CASE WHEN tpep_dropoff_datetime IS NULL OR tpep_dropoff_datetime = '' THEN NULL WHEN regexp_full_match(tpep_dropoff_datetime, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_strptime(replace(substr(tpep_dropoff_datetime, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(rpad(regexp_extract(tpep_dropoff_datetime, '\.(\d{1,6})$', 1), 6, '0') AS BIGINT)) END AS do_ts FROM trip_records_legacy),
legacy_flags AS (SELECT *, (tpep_pickup_datetime IS NULL OR tpep_pickup_datetime = '' OR pu_ts IS NOT NULL) AS pu_ok, (tpep_dropoff_datetime IS NULL OR tpep_dropoff_datetime = '' OR do_ts IS NOT NULL) AS do_ok FROM legacy_ts),
conformed AS (SELECT src_pos, file_month, CAST(VendorID AS INTEGER) AS VendorID, pu_ts AS tpep_pickup_datetime, do_ts AS tpep_dropoff_datetime,
  TRY_CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance,
  TRY_CAST(RatecodeID AS BIGINT) AS RatecodeID, store_and_fwd_flag,
  CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID, payment_type, fare_amount, extra, mta_tax,
  tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
  CASE WHEN isfinite(airport_fee) OR isinf(airport_fee) THEN airport_fee END AS Airport_fee
  FROM legacy_flags WHERE pu_ok AND do_ok), zones AS (SELECT LocationID, CASE WHEN Borough IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Borough END AS Borough, CASE WHEN Zone IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Zone END AS Zone, CASE WHEN service_zone IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE service_zone END AS service_zone FROM taxi_zones),
uses AS (SELECT PULocationID AS a, DOLocationID AS b, file_month FROM trip_records UNION ALL SELECT PULocationID, DOLocationID, file_month FROM conformed),
ids AS (SELECT a AS location_id, file_month FROM uses WHERE a IS NOT NULL
        UNION ALL SELECT b, file_month FROM uses WHERE b IS NOT NULL AND b IS DISTINCT FROM a),
g AS (SELECT location_id, min(file_month) AS first_file_month, max(file_month) AS last_file_month, count(*) AS trips FROM ids GROUP BY 1)
SELECT CAST(g.location_id AS INTEGER) AS location_id, z.Borough AS borough, z.Zone AS zone, first_file_month, last_file_month, trips
FROM g LEFT JOIN zones z ON g.location_id = z.LocationID
