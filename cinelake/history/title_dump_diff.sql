WITH greatest_rows AS (
    SELECT * FROM (
        SELECT 'old' AS side, * FROM all_prior_titles UNION ALL SELECT 'new', * EXCLUDE (title_link) FROM all_titles
    )
    WHERE tconst IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY side, tconst
        ORDER BY title_type DESC NULLS LAST, primary_title DESC NULLS LAST, original_title DESC NULLS LAST,
                 is_adult DESC NULLS LAST, start_year DESC NULLS LAST, end_year DESC NULLS LAST,
                 runtime_minutes DESC NULLS LAST, genres DESC NULLS LAST
    ) = 1
), yesterday AS (
    SELECT * EXCLUDE (side) FROM greatest_rows WHERE side = 'old'
), today AS (
    SELECT * EXCLUDE (side) FROM greatest_rows WHERE side = 'new'
)
SELECT tconst, 'changed' AS change_type, concat_ws(
    ',',
    CASE WHEN y.title_type IS DISTINCT FROM t.title_type THEN 'titleType' END,
    CASE WHEN y.primary_title IS DISTINCT FROM t.primary_title THEN 'primaryTitle' END,
    CASE WHEN y.original_title IS DISTINCT FROM t.original_title THEN 'originalTitle' END,
    CASE WHEN y.is_adult IS DISTINCT FROM t.is_adult THEN 'isAdult' END,
    CASE WHEN y.start_year IS DISTINCT FROM t.start_year THEN 'startYear' END,
    CASE WHEN y.end_year IS DISTINCT FROM t.end_year THEN 'endYear' END,
    CASE WHEN y.runtime_minutes IS DISTINCT FROM t.runtime_minutes THEN 'runtimeMinutes' END,
    CASE WHEN y.genres IS DISTINCT FROM t.genres THEN 'genres' END
) AS changed_columns
FROM yesterday y JOIN today t USING (tconst) WHERE changed_columns <> ''
UNION ALL SELECT tconst, 'added', NULL FROM today ANTI JOIN yesterday USING (tconst)
UNION ALL SELECT tconst, 'removed', NULL FROM yesterday ANTI JOIN today USING (tconst)
