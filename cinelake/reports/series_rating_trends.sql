WITH numbered AS (
    SELECT * FROM episodes WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parent_tconst, tconst ORDER BY season_number, episode_number) = 1
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY parent_tconst ORDER BY season_number, episode_number, tconst) AS place
    FROM numbered
)
SELECT parent_tconst, count(*) AS rated_count, arg_min(average_rating, place) AS first_rating,
       arg_max(average_rating, place) AS last_rating, round(regr_slope(average_rating, place), 9) AS change_per_episode
FROM ordered JOIN best_ratings USING (tconst)
GROUP BY parent_tconst HAVING count(*) >= 3
