WITH survivors AS (SELECT min(src_pos) AS src_pos, * EXCLUDE (src_pos) FROM trip_records GROUP BY ALL),
t AS (
  SELECT * FROM survivors
  WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime),
events AS (
  SELECT PULocationID AS location_id, tpep_pickup_datetime AS moment, 1 AS pickup FROM t
  UNION ALL SELECT DOLocationID, tpep_dropoff_datetime, 0 FROM t),
running AS (SELECT *, sum(2 * pickup - 1) OVER (PARTITION BY location_id ORDER BY moment, pickup ROWS UNBOUNDED PRECEDING) AS missing FROM events)
SELECT location_id, sum(pickup)::BIGINT AS pickups, sum(1 - pickup)::BIGINT AS dropoffs,
       greatest(max(missing), 0)::BIGINT AS taxis_starting,
       (greatest(max(missing), 0) - sum(2 * pickup - 1))::BIGINT AS taxis_ending
FROM running GROUP BY location_id
