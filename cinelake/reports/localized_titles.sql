WITH chosen AS (
    SELECT tconst, region,
           first(title ORDER BY types IS DISTINCT FROM 'display', ordering NULLS LAST, title) AS local_title,
           count(DISTINCT title) AS name_count
    FROM akas WHERE region IS NOT NULL AND title IS NOT NULL AND tconst IN (SELECT tconst FROM titles)
    GROUP BY tconst, region
)
SELECT *, NOT EXISTS (
    SELECT 1 FROM all_titles WHERE all_titles.tconst = chosen.tconst AND primary_title = local_title
) AS is_renamed
FROM chosen
