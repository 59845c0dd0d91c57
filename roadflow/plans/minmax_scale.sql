WITH cur AS (
    SELECT * FROM readings
    WHERE location_id IS NOT NULL AND datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime
                               ORDER BY loaded_at DESC, reading_id DESC) = 1
),
u AS (SELECT location_id, datetime, CASE WHEN traffic_volume >= 0 THEN traffic_volume END AS v,
             temp_celsius, rain_1h, clouds_all FROM cur),
p AS (
    SELECT c.location_id, c.datetime, o.k, q.v
    FROM u c CROSS JOIN range(0, 25) o(k)
    LEFT JOIN u q ON q.location_id = c.location_id AND q.datetime = c.datetime - to_hours(o.k)
),
m AS (
    SELECT location_id, datetime, max(v) FILTER (WHERE k = 1) AS lag_1, max(v) FILTER (WHERE k = 2) AS lag_2, max(v) FILTER (WHERE k = 3) AS lag_3, max(v) FILTER (WHERE k = 6) AS lag_6, max(v) FILTER (WHERE k = 12) AS lag_12, max(v) FILTER (WHERE k = 24) AS lag_24, CASE WHEN count(v) FILTER (WHERE k BETWEEN 1 AND 3) = 3 THEN sum(v) FILTER (WHERE k BETWEEN 1 AND 3) / 3 END AS rolling_mean_3, CASE WHEN count(v) FILTER (WHERE k BETWEEN 1 AND 6) = 6 THEN sum(v) FILTER (WHERE k BETWEEN 1 AND 6) / 6 END AS rolling_mean_6, CASE WHEN count(v) FILTER (WHERE k BETWEEN 1 AND 12) = 12 THEN sum(v) FILTER (WHERE k BETWEEN 1 AND 12) / 12 END AS rolling_mean_12
    FROM p GROUP BY location_id, datetime
),
fm AS (
    SELECT m.*, sin(2 * pi() * hour(m.datetime) / 24) AS hour_sin, cos(2 * pi() * hour(m.datetime) / 24) AS hour_cos,
           (isodow(m.datetime) - 1)::INTEGER AS day, u.temp_celsius, u.rain_1h, u.clouds_all, u.v AS label
    FROM m JOIN u USING (location_id, datetime)
    WHERE u.v IS NOT NULL AND lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL
      AND lag_6 IS NOT NULL AND lag_12 IS NOT NULL AND lag_24 IS NOT NULL AND rolling_mean_3 IS NOT NULL
      AND rolling_mean_6 IS NOT NULL AND rolling_mean_12 IS NOT NULL AND u.temp_celsius IS NOT NULL
      AND u.rain_1h IS NOT NULL AND u.clouds_all IS NOT NULL
),
sp AS (
    SELECT fm.*, CASE WHEN row_number() OVER (PARTITION BY location_id ORDER BY datetime)
                          <= floor(0.8 * count(*) OVER (PARTITION BY location_id)) THEN 'train' ELSE 'test' END AS split
    FROM fm
),
s AS (
    SELECT location_id, min(lag_1)::DOUBLE AS lag_1_lo, max(lag_1)::DOUBLE AS lag_1_hi, min(lag_2)::DOUBLE AS lag_2_lo, max(lag_2)::DOUBLE AS lag_2_hi, min(lag_3)::DOUBLE AS lag_3_lo, max(lag_3)::DOUBLE AS lag_3_hi, min(lag_6)::DOUBLE AS lag_6_lo, max(lag_6)::DOUBLE AS lag_6_hi, min(lag_12)::DOUBLE AS lag_12_lo, max(lag_12)::DOUBLE AS lag_12_hi, min(lag_24)::DOUBLE AS lag_24_lo, max(lag_24)::DOUBLE AS lag_24_hi, min(rolling_mean_3)::DOUBLE AS rolling_mean_3_lo, max(rolling_mean_3)::DOUBLE AS rolling_mean_3_hi, min(rolling_mean_6)::DOUBLE AS rolling_mean_6_lo, max(rolling_mean_6)::DOUBLE AS rolling_mean_6_hi, min(rolling_mean_12)::DOUBLE AS rolling_mean_12_lo, max(rolling_mean_12)::DOUBLE AS rolling_mean_12_hi, min(hour_sin)::DOUBLE AS hour_sin_lo, max(hour_sin)::DOUBLE AS hour_sin_hi, min(hour_cos)::DOUBLE AS hour_cos_lo, max(hour_cos)::DOUBLE AS hour_cos_hi, min(day)::DOUBLE AS day_lo, max(day)::DOUBLE AS day_hi, min(temp_celsius)::DOUBLE AS temp_celsius_lo, max(temp_celsius)::DOUBLE AS temp_celsius_hi, min(rain_1h)::DOUBLE AS rain_1h_lo, max(rain_1h)::DOUBLE AS rain_1h_hi, min(clouds_all)::DOUBLE AS clouds_all_lo, max(clouds_all)::DOUBLE AS clouds_all_hi, min(label)::DOUBLE AS label_lo, max(label)::DOUBLE AS label_hi
    FROM sp WHERE split = 'train' GROUP BY location_id
)
SELECT x.location_id, x.datetime, x.split, [CASE WHEN s.lag_1_hi = s.lag_1_lo THEN 0.0 ELSE (x.lag_1 - s.lag_1_lo) / (s.lag_1_hi - s.lag_1_lo) END, CASE WHEN s.lag_2_hi = s.lag_2_lo THEN 0.0 ELSE (x.lag_2 - s.lag_2_lo) / (s.lag_2_hi - s.lag_2_lo) END, CASE WHEN s.lag_3_hi = s.lag_3_lo THEN 0.0 ELSE (x.lag_3 - s.lag_3_lo) / (s.lag_3_hi - s.lag_3_lo) END, CASE WHEN s.lag_6_hi = s.lag_6_lo THEN 0.0 ELSE (x.lag_6 - s.lag_6_lo) / (s.lag_6_hi - s.lag_6_lo) END, CASE WHEN s.lag_12_hi = s.lag_12_lo THEN 0.0 ELSE (x.lag_12 - s.lag_12_lo) / (s.lag_12_hi - s.lag_12_lo) END, CASE WHEN s.lag_24_hi = s.lag_24_lo THEN 0.0 ELSE (x.lag_24 - s.lag_24_lo) / (s.lag_24_hi - s.lag_24_lo) END, CASE WHEN s.rolling_mean_3_hi = s.rolling_mean_3_lo THEN 0.0 ELSE (x.rolling_mean_3 - s.rolling_mean_3_lo) / (s.rolling_mean_3_hi - s.rolling_mean_3_lo) END, CASE WHEN s.rolling_mean_6_hi = s.rolling_mean_6_lo THEN 0.0 ELSE (x.rolling_mean_6 - s.rolling_mean_6_lo) / (s.rolling_mean_6_hi - s.rolling_mean_6_lo) END, CASE WHEN s.rolling_mean_12_hi = s.rolling_mean_12_lo THEN 0.0 ELSE (x.rolling_mean_12 - s.rolling_mean_12_lo) / (s.rolling_mean_12_hi - s.rolling_mean_12_lo) END, CASE WHEN s.hour_sin_hi = s.hour_sin_lo THEN 0.0 ELSE (x.hour_sin - s.hour_sin_lo) / (s.hour_sin_hi - s.hour_sin_lo) END, CASE WHEN s.hour_cos_hi = s.hour_cos_lo THEN 0.0 ELSE (x.hour_cos - s.hour_cos_lo) / (s.hour_cos_hi - s.hour_cos_lo) END, CASE WHEN s.day_hi = s.day_lo THEN 0.0 ELSE (x.day - s.day_lo) / (s.day_hi - s.day_lo) END, CASE WHEN s.temp_celsius_hi = s.temp_celsius_lo THEN 0.0 ELSE (x.temp_celsius - s.temp_celsius_lo) / (s.temp_celsius_hi - s.temp_celsius_lo) END, CASE WHEN s.rain_1h_hi = s.rain_1h_lo THEN 0.0 ELSE (x.rain_1h - s.rain_1h_lo) / (s.rain_1h_hi - s.rain_1h_lo) END, CASE WHEN s.clouds_all_hi = s.clouds_all_lo THEN 0.0 ELSE (x.clouds_all - s.clouds_all_lo) / (s.clouds_all_hi - s.clouds_all_lo) END] AS features,
       CASE WHEN s.label_hi = s.label_lo THEN 0.0 ELSE (x.label - s.label_lo) / (s.label_hi - s.label_lo) END AS label_scaled
FROM sp x LEFT JOIN s USING (location_id)
