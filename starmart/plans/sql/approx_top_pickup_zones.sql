WITH z AS (SELECT PULocationID, count(*) AS n FROM trip_records WHERE PULocationID IS NOT NULL GROUP BY 1)
SELECT PULocationID AS pickup_location_id, CAST(n AS DOUBLE) AS trips_estimate FROM z
WHERE n >= 0.01 * (SELECT sum(n) FROM z)
