SELECT *, coalesce(10 * title_count < 9 * lag(title_count) OVER (ORDER BY dump_date), false) AS is_short
FROM (
    SELECT dump_date, count(*) AS row_count, count(DISTINCT tconst) AS title_count,
           count(tconst) - count(DISTINCT tconst) AS surplus_rows,
           count(*) FILTER (loaded_at::DATE > dump_date) AS late_rows, max(loaded_at) AS last_loaded_at
    FROM history GROUP BY dump_date
)
