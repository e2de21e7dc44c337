WITH zones AS (SELECT LocationID, CASE WHEN Borough IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Borough END AS Borough, CASE WHEN Zone IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Zone END AS Zone, CASE WHEN service_zone IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE service_zone END AS service_zone FROM taxi_zones)
SELECT t.src_pos, t.PULocationID, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone,
       t.DOLocationID, dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone
FROM trip_records t LEFT JOIN zones pz ON t.PULocationID = pz.LocationID LEFT JOIN zones dz ON t.DOLocationID = dz.LocationID
