WITH r AS (SELECT DISTINCT reading_id, location_id, traffic_volume FROM readings),
j AS (
    SELECT r.reading_id, s.lanes * 1800 AS capacity,
           CASE WHEN r.traffic_volume IS NOT NULL
                THEN least(greatest(r.traffic_volume, 0), s.lanes * 1800) END AS volume
    FROM r LEFT JOIN sites s ON s.location_id = r.location_id
),
k AS (SELECT *, volume IS NOT NULL AND capacity IS NOT NULL AND capacity <> 0 AS ok FROM j)
SELECT reading_id, capacity, volume,
       CASE WHEN ok THEN least(1000, (2000 * volume::HUGEINT + capacity) // (2 * capacity)) / 10.0 END AS occupancy_est,
       CASE WHEN ok THEN (20000 * volume::HUGEINT + capacity) // (2 * capacity) / 10000.0 END AS congestion_index,
       CASE WHEN ok THEN
            CASE WHEN 100 * volume > 90 * capacity THEN 'Severe'
                 WHEN 100 * volume > 75 * capacity THEN 'High'
                 WHEN 100 * volume > 50 * capacity THEN 'Medium'
                 WHEN 100 * volume > 25 * capacity THEN 'Low'
                 ELSE 'Free Flow' END END AS congestion_level
FROM k
