SELECT r.reading_id,
       w.weather_main AS condition_main, w.rain_1h AS nominal_rain, w.snow_1h AS nominal_snow,
       w.clouds_all AS nominal_clouds, coalesce(w.traffic_factor, 1.0) AS weather_factor,
       CAST(round(CAST(r.temp_celsius AS DECIMAL(18,6)) + 273.15, 2) AS DOUBLE) AS temp_kelvin
FROM (SELECT DISTINCT reading_id, weather_desc, temp_celsius FROM readings) r
LEFT JOIN weather_conditions w ON w.weather_desc = lower(trim(r.weather_desc))
