WITH dated AS (
    SELECT acting.*, title_year,
           title_year - lag(title_year) OVER (PARTITION BY nconst ORDER BY title_year) - 1 AS idle_years
    FROM acting LEFT JOIN (
        SELECT tconst, min(start_year) AS title_year FROM all_titles
        WHERE start_year BETWEEN 1870 AND 2040 GROUP BY tconst
    ) USING (tconst)
)
SELECT nconst, count(DISTINCT tconst) AS title_count, count(DISTINCT tconst) FILTER (ordering = 1) AS lead_count,
       min(title_year) AS first_year, max(title_year) AS last_year,
       count(DISTINCT title_year)::INTEGER AS active_years, greatest(0, max(idle_years)) AS longest_break
FROM dated GROUP BY nconst
