WITH runs AS (
    SELECT min(start_year) AS first_year, max(end_year) AS last_year
    FROM titles WHERE tconst IS NOT NULL AND title_type IN ('TvSeries', 'TvMiniSeries') GROUP BY tconst
)
SELECT air_year::INTEGER AS air_year, count(*) AS on_air,
       count(*) FILTER (air_year = first_year) AS started, count(*) FILTER (air_year = last_year) AS ended
FROM runs JOIN range(1870, 2026) years(air_year) ON air_year BETWEEN first_year AND coalesce(last_year, 2025)
WHERE first_year >= 1870
GROUP BY years.air_year
