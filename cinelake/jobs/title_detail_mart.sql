WITH leads AS (
    SELECT tconst, nconst AS lead_nconst FROM acting
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY ordering NULLS LAST, nconst) = 1
)
SELECT t.tconst, primary_title, average_rating, number_of_votes,
       (SELECT count(*) FROM directed WHERE directed.tconst = t.tconst) AS director_count,
       (SELECT count(*) FROM casts WHERE casts.tconst = t.tconst) AS cast_size,
       lead_nconst,
       (SELECT min(primary_name) FROM people WHERE nconst = lead_nconst) AS lead_name,
       (SELECT count(DISTINCT region) FROM akas WHERE akas.tconst = t.tconst) AS region_count,
       (SELECT count(DISTINCT episodes.tconst) FROM episodes WHERE parent_tconst = t.tconst) AS episode_count
FROM (SELECT tconst, min(primary_title) AS primary_title FROM titles WHERE tconst IS NOT NULL GROUP BY tconst) t
LEFT JOIN best_ratings USING (tconst)
LEFT JOIN leads USING (tconst)
