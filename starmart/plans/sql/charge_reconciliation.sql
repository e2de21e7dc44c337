WITH survivors AS (SELECT min(src_pos) AS src_pos, file_month, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee FROM trip_records GROUP BY ALL), c AS (
  SELECT file_month, CAST(total_amount AS DECIMAL(18,2)) AS total,
    coalesce(CAST(fare_amount AS DECIMAL(18,2)), 0) + coalesce(CAST(extra AS DECIMAL(18,2)), 0)
    + coalesce(CAST(mta_tax AS DECIMAL(18,2)), 0) + coalesce(CAST(tip_amount AS DECIMAL(18,2)), 0)
    + coalesce(CAST(tolls_amount AS DECIMAL(18,2)), 0) + coalesce(CAST(improvement_surcharge AS DECIMAL(18,2)), 0)
    + coalesce(CAST(congestion_surcharge AS DECIMAL(18,2)), 0) + coalesce(CAST(Airport_fee AS DECIMAL(18,2)), 0) AS parts
  FROM survivors)
SELECT file_month, count(*) AS trips,
  count(*) FILTER (WHERE total IS NULL OR total <> parts) AS off_trips,
  CAST(sum(total - parts) FILTER (WHERE total IS NOT NULL AND total <> parts) AS DECIMAL(18,2)) AS off_amount
FROM c GROUP BY 1
