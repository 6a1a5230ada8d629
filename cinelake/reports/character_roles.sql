WITH lists AS (
    -- json_valid tolerates a trailing comma, which JSON does not.
    SELECT tconst, nconst,
           CASE WHEN json_valid(characters) AND NOT regexp_matches(characters, ',\s*\]\s*$')
                THEN json_extract_string(characters, '$[*]') END AS items
    FROM acting
), roles AS (
    SELECT *, count(*) OVER (PARTITION BY character_name, nconst) AS times_played
    FROM (SELECT DISTINCT tconst, nconst, unnest(items) AS character_name FROM lists)
)
SELECT character_name, count(DISTINCT tconst) AS title_count, count(DISTINCT nconst) AS performer_count,
       first(nconst ORDER BY times_played DESC, nconst) AS top_nconst
FROM roles WHERE character_name <> '' GROUP BY character_name
