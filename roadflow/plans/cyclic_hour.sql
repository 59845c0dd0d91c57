SELECT reading_id,
       sin(2 * pi() * hour(datetime) / 24) AS hour_sin,
       cos(2 * pi() * hour(datetime) / 24) AS hour_cos
FROM (SELECT DISTINCT reading_id, datetime FROM readings WHERE datetime IS NOT NULL)
