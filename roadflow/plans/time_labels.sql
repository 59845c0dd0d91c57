SELECT reading_id,
       lpad(hour(datetime)::VARCHAR, 2, '0') AS hour_text,
       lpad(hour(datetime)::VARCHAR, 2, '0') || ':00' AS hour_label,
       dayname(datetime) AS day_name,
       dayname(datetime) || '_' || lpad(hour(datetime)::VARCHAR, 2, '0') AS slot
FROM (SELECT DISTINCT reading_id, datetime FROM readings WHERE datetime IS NOT NULL)
