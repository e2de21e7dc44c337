WITH ids AS (SELECT DISTINCT LocationID FROM taxi_zones),
r AS (SELECT
  count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickup,
  count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime < tpep_pickup_datetime) AS dropoff_before_pickup,
  count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL AND strftime(tpep_pickup_datetime, '%Y-%m') <> file_month) AS pickup_outside_file_month,
  count(*) FILTER (WHERE fare_amount < 0) AS negative_fare,
  count(*) FILTER (WHERE PULocationID IS NULL OR PULocationID NOT IN (SELECT LocationID FROM ids)) AS unknown_pickup_zone,
  count(*) FILTER (WHERE DOLocationID IS NULL OR DOLocationID NOT IN (SELECT LocationID FROM ids)) AS unknown_dropoff_zone,
  count(*) FILTER (WHERE RatecodeID IS NOT NULL AND RatecodeID NOT IN (1, 2, 3, 4, 5, 6, 99)) AS unlisted_rate_code,
  count(*) FILTER (WHERE payment_type IS NULL OR payment_type NOT IN (0, 1, 2, 3, 4, 5, 6)) AS unlisted_payment_type,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (src_pos) FROM trip_records)) AS repeated_record
  FROM trip_records)
UNPIVOT r ON COLUMNS(*) INTO NAME rule VALUE violations
