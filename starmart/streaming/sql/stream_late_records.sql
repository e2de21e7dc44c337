WITH s AS (SELECT src_pos, file_month, tpep_pickup_datetime,
  max(tpep_pickup_datetime) OVER (ORDER BY src_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
  FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL)
SELECT src_pos, file_month, tpep_pickup_datetime, seen_max, epoch_us(seen_max - tpep_pickup_datetime) / 60000000.0 AS lateness_minutes
FROM s WHERE seen_max IS NOT NULL AND epoch_us(seen_max - tpep_pickup_datetime) > CAST(86400000000 AS BIGINT)
