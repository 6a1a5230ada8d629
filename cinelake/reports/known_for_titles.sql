WITH claims AS (
    SELECT DISTINCT nconst, trim(unnest(string_split(known_for_titles, ',')), ' ') AS tconst FROM people
)
SELECT nconst, claims.tconst, title_names.tconst IS NOT NULL AS in_catalogue, primary_title,
       EXISTS (SELECT 1 FROM all_credits c WHERE c.tconst = claims.tconst AND c.nconst = claims.nconst) AS is_credited
FROM claims LEFT JOIN title_names ON title_names.tconst = claims.tconst
WHERE nconst IS NOT NULL AND claims.tconst <> ''
