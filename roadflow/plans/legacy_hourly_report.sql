WITH f AS (
    SELECT line_id, file_name, line_no,
           regexp_matches(line, '^(?:(?:"(?:[^"]|"")*"|[^,]*),){8}') AS enough,
           CASE WHEN length(regexp_extract(line, '^(?:(?:"(?:[^"]|"")*"|[^,]*),){0}("(?:[^"]|"")*"|[^,]*)', 1)) >= 2 AND starts_with(regexp_extract(line, '^(?:(?:"(?:[^"]|"")*"|[^,]*),){0}("(?:[^"]|"")*"|[^,]*)', 1), '"') AND ends_with(regexp_extract(line, '^(?:(?:"(?:[^"]|"")*"|[^,]*),){0}("(?:[^"]|"")*"|[^,]*)', 1), '"')
                THEN replace(substr(regexp_extract(line, '^(?:(?:"(?:[^"]|"")*"|[^,]*),){0}("(?:[^"]|"")*"|[^,]*)', 1), 2, length(regexp_extract(line, '^(?:(?:"(?:[^"]|"")*"|[^,]*),){0}("(?:[^"]|"")*"|[^,]*)', 1)) - 2), '""', '"') ELSE regexp_extract(line, '^(?:(?:"(?:[^"]|"")*"|[^,]*),){0}("(?:[^"]|"")*"|[^,]*)', 1) END AS f0,
           trim(CASE WHEN length(regexp_extract(line, '^(?:(?:"(?:[^"]|"")*"|[^,]*),){8}("(?:[^"]|"")*"|[^,]*)', 1)) >= 2 AND starts_with(regexp_extract(line, '^(?:(?:"(?:[^"]|"")*"|[^,]*),){8}("(?:[^"]|"")*"|[^,]*)', 1), '"') AND ends_with(regexp_extract(line, '^(?:(?:"(?:[^"]|"")*"|[^,]*),){8}("(?:[^"]|"")*"|[^,]*)', 1), '"')
                THEN replace(substr(regexp_extract(line, '^(?:(?:"(?:[^"]|"")*"|[^,]*),){8}("(?:[^"]|"")*"|[^,]*)', 1), 2, length(regexp_extract(line, '^(?:(?:"(?:[^"]|"")*"|[^,]*),){8}("(?:[^"]|"")*"|[^,]*)', 1)) - 2), '""', '"') ELSE regexp_extract(line, '^(?:(?:"(?:[^"]|"")*"|[^,]*),){8}("(?:[^"]|"")*"|[^,]*)', 1) END) AS f8
    FROM legacy_lines
),
p AS (
    SELECT *,
           CASE WHEN regexp_full_match(f0, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN TRY_CAST(f0 AS TIMESTAMP) END AS ts,
           CASE WHEN regexp_full_match(f8, '[+-]?\d+') THEN TRY_CAST(f8 AS BIGINT) END AS vol
    FROM f
),
c AS (
    SELECT *,
           CASE WHEN line_no = 1 THEN 'header'
                WHEN NOT enough THEN 'short_row'
                WHEN ts IS NULL THEN 'bad_time'
                WHEN vol IS NULL THEN 'bad_volume' END AS reason
    FROM p
)
SELECT lpad(hour(ts)::VARCHAR, 2, '0') AS hour, sign(sum(vol)) * ((200 * abs(sum(vol))::HUGEINT + count(*)) // (2 * count(*))) / 100.0 AS avg_volume,
       count(*) AS records
FROM c WHERE reason IS NULL GROUP BY 1
