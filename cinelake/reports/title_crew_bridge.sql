WITH lists AS (
    SELECT tconst, 'director' AS crew_role, string_split(directors, ',') AS items FROM crew
    UNION ALL
    SELECT tconst, 'writer', string_split(writers, ',') FROM crew
), listed AS (
    SELECT tconst, crew_role, trim(unnest(items), ' ') AS nconst, generate_subscripts(items, 1) AS place FROM lists
)
SELECT tconst, crew_role, nconst, min(place)::INTEGER AS list_position, min(primary_name) AS primary_name
FROM listed LEFT JOIN (SELECT nconst, min(primary_name) AS primary_name FROM people GROUP BY nconst) USING (nconst)
WHERE tconst IS NOT NULL AND nconst <> ''
GROUP BY tconst, crew_role, nconst
