WITH layouts(sourceName, first_column, width, integers, decimals) AS (
    VALUES ('name.basics', 'nconst', 6, [3, 4], []),
           ('title.akas', 'titleId', 8, [2, 8], []),
           ('title.basics', 'tconst', 9, [5, 6, 7, 8], []),
           ('title.crew', 'tconst', 3, [], []),
           ('title.episode', 'tconst', 4, [3, 4], []),
           ('title.principals', 'tconst', 6, [2], []),
           ('title.ratings', 'tconst', 3, [3], [2])
), split AS (
    SELECT *, string_split(lineText, chr(9)) AS f
    FROM dump_lines LEFT JOIN layouts USING (sourceName) WHERE lineNumber <> 1
)
SELECT lineId AS line_id, sourceName AS source_name, lineText AS line_text,
       CASE WHEN width IS NULL THEN 'unknown_source'
            WHEN coalesce(lineText, '') = '' THEN 'blank'
            WHEN len(f) <> width THEN 'field_count'
            WHEN f[1] = first_column THEN 'header'
            WHEN f[1] IN ('', '\N') THEN 'missing_key'
            WHEN len([i FOR i IN integers IF f[i] NOT IN ('', '\N')
                      AND try_cast(regexp_extract(f[i], '^[+-]?[0-9]+$') AS INTEGER) IS NULL]) > 0
              OR len([i FOR i IN decimals IF f[i] NOT IN ('', '\N')
                      AND NOT regexp_full_match(f[i], '[+-]?[0-9]+(\.[0-9]+)?')]) > 0 THEN 'bad_number'
            WHEN len([field FOR field IN f IF regexp_full_match(field, '"[^"]*')]) > 0 THEN 'open_quote'
       END AS reason
FROM split WHERE reason IS NOT NULL
