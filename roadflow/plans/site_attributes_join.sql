SELECT r.reading_id, r.location_id, s.location_name, s.road AS site_road,
       s.latitude, s.longitude, s.lanes, s.speed_limit, s.lanes * 1800 AS capacity
FROM (SELECT DISTINCT reading_id, location_id FROM readings) r
LEFT JOIN sites s ON s.location_id = r.location_id
