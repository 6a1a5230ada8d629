WITH seasons AS (
    SELECT parent_tconst, season_number, count(*) AS episode_count, count(average_rating) AS rated_count,
           coalesce(sum(number_of_votes), 0)::BIGINT AS total_votes, avg(average_rating) AS mean_rating,
           first(tconst ORDER BY average_rating DESC, number_of_votes DESC, tconst)
               FILTER (average_rating IS NOT NULL) AS best_tconst
    FROM (SELECT DISTINCT parent_tconst, season_number, tconst FROM episodes) LEFT JOIN best_ratings USING (tconst)
    WHERE parent_tconst IS NOT NULL AND tconst IS NOT NULL
    GROUP BY parent_tconst, season_number
)
SELECT *, lag(mean_rating) OVER (
    PARTITION BY parent_tconst, season_number IS NULL ORDER BY season_number
) AS previous_mean_rating
FROM seasons
