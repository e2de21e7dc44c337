WITH f AS (SELECT path, regexp_extract(path, '^landing/yellow_taxi/yellow_tripdata_(\d{4}-(0[1-9]|1[0-2]))\.parquet$', 1) AS file_month, modified_at
  FROM landing_files WHERE regexp_full_match(path, 'landing/yellow_taxi/yellow_tripdata_\d{4}-(0[1-9]|1[0-2])\.parquet')),
c AS (SELECT file_month, count(*) AS records FROM trip_records GROUP BY 1)
SELECT f.path, f.file_month, CAST(row_number() OVER (ORDER BY modified_at, path) AS INTEGER) AS load_order, coalesce(c.records, 0) AS records
FROM f LEFT JOIN c USING (file_month)
