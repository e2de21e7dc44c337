WITH zones AS (SELECT LocationID, CASE WHEN Borough IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Borough END AS Borough, CASE WHEN Zone IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Zone END AS Zone, CASE WHEN service_zone IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE service_zone END AS service_zone FROM taxi_zones)
SELECT k.DOLocationID AS dropoff_location_id, z.Borough AS dropoff_location_borough, z.Zone AS dropoff_location_zone
FROM (SELECT DISTINCT DOLocationID FROM trip_records) k LEFT JOIN zones z ON k.DOLocationID = z.LocationID
