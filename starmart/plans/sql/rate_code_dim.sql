SELECT RatecodeID AS rate_code_id, CASE RatecodeID WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark' WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride' WHEN 99 THEN 'Unknown' END AS rate_code_name FROM (SELECT DISTINCT RatecodeID FROM trip_records)
