WITH survivors AS (SELECT min(src_pos) AS src_pos, * EXCLUDE (src_pos) FROM trip_records GROUP BY ALL),
t AS (SELECT tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM survivors WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
h AS (SELECT p, d, unnest(generate_series(date_trunc('hour', p), d - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start FROM t),
moments AS (SELECT DISTINCT hour_start, greatest(p, hour_start) AS m FROM h),
at_once AS (SELECT hour_start, m, count(*) AS n FROM moments JOIN h USING (hour_start) WHERE p <= m AND d > m GROUP BY ALL),
peaks AS (SELECT hour_start, max(n) AS peak_trips FROM at_once GROUP BY ALL),
times AS (
  SELECT hour_start, sum(epoch_us(least(d, hour_start + INTERVAL 1 HOUR) - greatest(p, hour_start))) / 3600000000.0 AS mean_trips
  FROM h GROUP BY ALL)
SELECT hour_start, peak_trips, mean_trips FROM peaks JOIN times USING (hour_start)
