SELECT reading_id,
       hour(datetime)::INTEGER AS hour,
       (isodow(datetime) - 1)::INTEGER AS day_of_week,
       dayname(datetime) AS day_name,
       month(datetime)::INTEGER AS month,
       monthname(datetime) AS month_name,
       year(datetime)::INTEGER AS year,
       weekofyear(datetime)::INTEGER AS week_of_year
FROM (SELECT DISTINCT reading_id, datetime FROM readings WHERE datetime IS NOT NULL)
