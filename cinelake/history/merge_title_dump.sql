WITH greatest_rows AS (
    SELECT * FROM (
        SELECT 'old' AS side, * FROM prior_titles UNION ALL SELECT 'new', * EXCLUDE (title_link) FROM titles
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
SELECT *, 'inserted' AS merge_state FROM today ANTI JOIN yesterday USING (tconst)
UNION ALL SELECT *, 'withdrawn' FROM yesterday ANTI JOIN today USING (tconst)
UNION ALL SELECT *, 'unchanged' FROM (FROM today INTERSECT FROM yesterday)
UNION ALL SELECT *, 'updated' FROM (FROM today EXCEPT FROM yesterday) SEMI JOIN yesterday USING (tconst)
