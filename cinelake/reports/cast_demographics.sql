WITH movie_years AS (
    SELECT tconst, min(start_year) AS released FROM titles
    WHERE title_type = 'Movie' AND start_year BETWEEN 1870 AND 2040 GROUP BY tconst
), births AS (
    SELECT nconst, min(birth_year)::BIGINT AS born FROM people GROUP BY nconst
), parts AS (
    SELECT released // 10 * 10 AS decade, category, bool_or(ordering = 1) AS is_lead,
           if(released - born BETWEEN 0 AND 110, released - born, NULL) AS age
    FROM acting JOIN movie_years USING (tconst) LEFT JOIN births USING (nconst)
    WHERE category IN ('actor', 'actress') GROUP BY tconst, nconst, category, released, born
)
SELECT decade, category, count(*) AS part_count, count(*) FILTER (is_lead) AS lead_count, count(age) AS aged_count,
       count(*) / sum(count(*)) OVER (PARTITION BY decade) AS part_share, median(age)::DOUBLE AS median_age
FROM parts GROUP BY decade, category
