SELECT r.reading_id,
       CASE WHEN h.holiday_name IS NULL THEN 0 ELSE 1 END AS holiday,
       coalesce(h.holiday_name, 'None') AS holiday_name,
       coalesce(h.traffic_factor, 1.0) AS holiday_factor
FROM (SELECT DISTINCT reading_id, datetime FROM readings WHERE datetime IS NOT NULL) r
LEFT JOIN holidays h ON h.holiday_date = CAST(r.datetime AS DATE)
