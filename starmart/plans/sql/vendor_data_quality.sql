WITH ids AS (SELECT DISTINCT LocationID FROM taxi_zones),
g AS (SELECT file_month, VendorID, count(*) AS records,
  count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickup,
  count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime < tpep_pickup_datetime) AS dropoff_before_pickup,
  count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL AND strftime(tpep_pickup_datetime, '%Y-%m') <> file_month) AS pickup_outside_file_month,
  count(*) FILTER (WHERE fare_amount < 0) AS negative_fare,
  count(*) FILTER (WHERE PULocationID IS NULL OR PULocationID NOT IN (SELECT LocationID FROM ids)) AS unknown_pickup_zone,
  count(*) FILTER (WHERE DOLocationID IS NULL OR DOLocationID NOT IN (SELECT LocationID FROM ids)) AS unknown_dropoff_zone,
  count(*) FILTER (WHERE RatecodeID IS NOT NULL AND RatecodeID NOT IN (1, 2, 3, 4, 5, 6, 99)) AS unlisted_rate_code,
  count(*) FILTER (WHERE payment_type IS NULL OR payment_type NOT IN (0, 1, 2, 3, 4, 5, 6)) AS unlisted_payment_type
  FROM trip_records GROUP BY 1, 2),
d AS (SELECT file_month, VendorID, count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (src_pos) FROM trip_records) GROUP BY 1, 2),
w AS (SELECT g.*, g.records - d.n AS repeated_record FROM g JOIN d ON g.file_month = d.file_month AND g.VendorID IS NOT DISTINCT FROM d.VendorID),
u AS (UNPIVOT w ON null_pickup, dropoff_before_pickup, pickup_outside_file_month, negative_fare, unknown_pickup_zone,
      unknown_dropoff_zone, unlisted_rate_code, unlisted_payment_type, repeated_record INTO NAME rule VALUE violations)
SELECT file_month, VendorID, rule, records, violations, violations / records AS share FROM u
