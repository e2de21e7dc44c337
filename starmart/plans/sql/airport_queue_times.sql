WITH survivors AS (SELECT min(src_pos) AS src_pos, * EXCLUDE (src_pos) FROM trip_records GROUP BY ALL),
airports AS (SELECT DISTINCT LocationID AS zone FROM taxi_zones WHERE service_zone = 'Airports'),
arrivals AS (SELECT zone, tpep_dropoff_datetime AS d FROM survivors JOIN airports ON DOLocationID = zone WHERE tpep_dropoff_datetime IS NOT NULL),
pickups AS (SELECT DISTINCT zone, tpep_pickup_datetime AS p FROM survivors JOIN airports ON PULocationID = zone WHERE tpep_pickup_datetime IS NOT NULL),
waits AS (
  SELECT a.zone, hour(d) AS h, epoch_us(p - d) / 60000000.0 AS wait
  FROM arrivals a ASOF LEFT JOIN pickups q ON a.zone = q.zone AND q.p >= a.d)
SELECT zone AS airport_location_id, h AS dropoff_hour, count(*) AS arrivals, count(*) - count(wait) AS unmatched,
  quantile_disc(wait, 0.5) AS median_wait_minutes, quantile_disc(wait, 0.9) AS p90_wait_minutes
FROM waits GROUP BY ALL
