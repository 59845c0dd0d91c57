WITH cut AS (
    SELECT line_id, line_no, regexp_extract(line,
        '^("(?:[^"]|"")*"|[^,]*),("(?:[^"]|"")*"|[^,]*),("(?:[^"]|"")*"|[^,]*),("(?:[^"]|"")*"|[^,]*),("(?:[^"]|"")*"|[^,]*),("(?:[^"]|"")*"|[^,]*),("(?:[^"]|"")*"|[^,]*),("(?:[^"]|"")*"|[^,]*),("(?:[^"]|"")*"|[^,]*)(?:,("(?:[^"]|"")*"|[^,]*))?',
        ['f0', 'f1', 'f2', 'f3', 'f4', 'f5', 'f6', 'f7', 'f8', 'f9']) AS f
    FROM legacy_lines
),
plain AS (
    SELECT line_id, line_no, list_transform([f.f0, f.f1, f.f4, f.f5, f.f6, f.f7, f.f8, f.f9], lambda x:
        CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
             THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS v
    FROM cut
),
legacy AS (
    SELECT trim(v[2]) AS location_id, TRY_CAST(v[1] AS TIMESTAMP) AS datetime, 'legacy' AS source,
           TRY_CAST(trim(v[7]) AS BIGINT) AS traffic_volume, nullif(trim(v[8]), '') AS weather_desc,
           CASE WHEN regexp_full_match(trim(v[3]), '[+-]?\d+(\.\d+)?') THEN trim(v[3])::DOUBLE END AS temp_celsius,
           CASE WHEN regexp_full_match(trim(v[4]), '[+-]?\d+(\.\d+)?') THEN trim(v[4])::DOUBLE END AS rain_1h,
           CASE WHEN regexp_full_match(trim(v[5]), '[+-]?\d+(\.\d+)?') THEN trim(v[5])::DOUBLE END AS snow_1h,
           CASE WHEN regexp_full_match(trim(v[6]), '[+-]?\d+') THEN TRY_CAST(trim(v[6]) AS INT) END AS clouds_all,
           line_id
    FROM plain
    WHERE line_no <> 1 AND trim(v[2]) <> '' AND regexp_full_match(trim(v[7]), '[+-]?\d+')
      AND regexp_full_match(v[1], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
),
cur AS (
    SELECT location_id, datetime, 'current' AS source, traffic_volume::BIGINT AS traffic_volume, weather_desc,
           temp_celsius, rain_1h, snow_1h, clouds_all
    FROM readings
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY loaded_at DESC, reading_id DESC) = 1
),
old AS (
    SELECT * FROM legacy WHERE datetime IS NOT NULL AND traffic_volume IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY line_id DESC) = 1
)
SELECT * FROM cur
UNION ALL
SELECT * EXCLUDE (line_id) FROM old
WHERE NOT EXISTS (FROM cur WHERE cur.location_id = old.location_id AND cur.datetime = old.datetime)
