SELECT reading_id,
       CASE WHEN isodow(datetime) - 1 >= 5 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour(datetime) BETWEEN 6 AND 9 OR hour(datetime) BETWEEN 15 AND 18 THEN 1 ELSE 0 END AS is_peak_hour,
       CASE WHEN hour(datetime) >= 22 OR hour(datetime) <= 5 THEN 1 ELSE 0 END AS is_night,
       CASE WHEN month(datetime) IN (12, 1, 2) THEN 'Winter'
                WHEN month(datetime) IN (3, 4, 5) THEN 'Spring'
                WHEN month(datetime) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season
FROM (SELECT DISTINCT reading_id, datetime FROM readings WHERE datetime IS NOT NULL)
