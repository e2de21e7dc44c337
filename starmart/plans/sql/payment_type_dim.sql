SELECT payment_type AS payment_type_id, CASE payment_type WHEN 0 THEN 'Unknown' WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END AS payment_type_name FROM (SELECT DISTINCT payment_type FROM trip_records)
