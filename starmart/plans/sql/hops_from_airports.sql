WITH RECURSIVE zones AS (SELECT LocationID, CASE WHEN Borough IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Borough END AS Borough, CASE WHEN Zone IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Zone END AS Zone, CASE WHEN service_zone IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE service_zone END AS service_zone FROM taxi_zones),
survivors AS (SELECT DISTINCT * EXCLUDE (src_pos) FROM trip_records),
edges AS (SELECT DISTINCT PULocationID AS s, DOLocationID AS d FROM survivors WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL),
bfs(node, hops) AS (SELECT LocationID, 0 FROM zones WHERE service_zone = 'Airports'
  UNION SELECT e.d, b.hops + 1 FROM bfs b JOIN edges e ON e.s = b.node WHERE b.hops < 300)
SELECT CAST(node AS INTEGER) AS location_id, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY node
