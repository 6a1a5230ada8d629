WITH typed AS (
    SELECT *, count(*) OVER (PARTITION BY title_type) AS type_titles
    FROM (SELECT DISTINCT tconst, title_type FROM titles WHERE tconst IS NOT NULL)
)
SELECT region, title_type, count(DISTINCT tconst) AS covered_titles,
       count(DISTINCT tconst) / min(type_titles) AS coverage, count(DISTINCT language) AS language_count
FROM typed JOIN akas USING (tconst) WHERE region IS NOT NULL GROUP BY region, title_type
