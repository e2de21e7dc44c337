WITH survivors AS (SELECT DISTINCT * EXCLUDE (src_pos) FROM trip_records),
t AS (SELECT PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
             CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
             epoch_us(tpep_dropoff_datetime - tpep_pickup_datetime) / 60000000.0 AS minutes
      FROM survivors
      WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime
        AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL)
SELECT pickup_location_id, dropoff_location_id, pickup_hour, count(*) AS trips,
       quantile_disc(minutes, 0.5) AS median_minutes, quantile_disc(minutes, 0.9) AS p90_minutes
FROM t GROUP BY 1, 2, 3
