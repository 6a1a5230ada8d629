WITH numbered AS (
    SELECT parent_tconst, tconst, season_number, episode_number FROM episodes
    WHERE parent_tconst IS NOT NULL AND tconst IS NOT NULL AND season_number IS NOT NULL AND episode_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parent_tconst, tconst ORDER BY season_number, episode_number) = 1
)
SELECT *, row_number() OVER series AS series_position,
       lag(tconst) OVER series AS previous_tconst, lead(tconst) OVER series AS next_tconst,
       greatest(0, episode_number::BIGINT - 1 - greatest(0, lag(episode_number, 1, 0) OVER season)) AS skipped_before
FROM numbered
WINDOW series AS (PARTITION BY parent_tconst ORDER BY season_number, episode_number, tconst),
       season AS (PARTITION BY parent_tconst, season_number ORDER BY episode_number, tconst)
