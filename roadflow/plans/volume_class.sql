SELECT reading_id,
       CASE WHEN traffic_volume > 4500 THEN 'High'
            WHEN traffic_volume > 2000 THEN 'Medium'
            WHEN traffic_volume IS NOT NULL THEN 'Low' END AS volume_class
FROM (SELECT DISTINCT reading_id, traffic_volume FROM readings)
