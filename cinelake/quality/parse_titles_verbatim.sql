WITH split AS (
    SELECT lineId, [nullif(nullif(field, ''), '\N') FOR field IN string_split(lineText, chr(9))] AS f
    FROM dump_lines WHERE sourceName = 'title.basics' AND lineNumber <> 1 AND lineText <> ''
)
SELECT lineId AS line_id, f[1] AS tconst, f[2] AS title_type, f[3] AS primary_title, f[4] AS original_title,
       try_cast(regexp_extract(f[5], '^[+-]?[0-9]+$') AS INTEGER) AS is_adult,
       try_cast(regexp_extract(f[6], '^[+-]?[0-9]+$') AS INTEGER) AS start_year,
       try_cast(regexp_extract(f[7], '^[+-]?[0-9]+$') AS INTEGER) AS end_year,
       try_cast(regexp_extract(f[8], '^[+-]?[0-9]+$') AS INTEGER) AS runtime_minutes,
       f[9] AS genres
FROM split
