WITH lives AS (
    SELECT nconst, min(birth_year) FILTER (birth_year >= 1000) AS birth_year,
           max(death_year) FILTER (death_year >= 1000) AS death_year
    FROM people GROUP BY nconst
), years AS (
    SELECT tconst, min(start_year) AS start_year FROM all_titles WHERE start_year BETWEEN 1870 AND 2040 GROUP BY tconst
)
SELECT tconst, nconst, start_year, birth_year, death_year,
       CASE WHEN start_year < birth_year THEN 'before_birth' ELSE 'after_death' END AS conflict
FROM casts JOIN lives USING (nconst) JOIN years USING (tconst)
WHERE start_year < birth_year OR start_year - 5 > death_year
