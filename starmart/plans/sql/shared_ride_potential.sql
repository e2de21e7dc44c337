WITH RECURSIVE survivors AS (SELECT min(src_pos) AS src_pos, * EXCLUDE (src_pos) FROM trip_records GROUP BY ALL),
t AS (
  SELECT PULocationID AS a, DOLocationID AS b, tpep_pickup_datetime AS p,
    row_number() OVER (PARTITION BY PULocationID, DOLocationID ORDER BY tpep_pickup_datetime, src_pos) AS n
  FROM survivors WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL),
-- Takes trips in order: each is paired with the one before it if that is free and near enough.
walk AS (
  SELECT a, b, p, n, false AS paired FROM t WHERE n = 1
  UNION ALL
  SELECT t.a, t.b, t.p, t.n, NOT w.paired AND t.p - w.p <= INTERVAL 10 MINUTE FROM walk w JOIN t ON t.a = w.a AND t.b = w.b AND t.n = w.n + 1)
SELECT a AS pickup_location_id, count(*) AS trips, count(*) FILTER (paired) AS shared_rides FROM walk GROUP BY a
