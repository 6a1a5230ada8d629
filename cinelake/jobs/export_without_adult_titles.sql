WITH adult AS (
    SELECT tconst FROM all_titles WHERE is_adult = 1 AND tconst IS NOT NULL
), barred AS (
    FROM adult UNION SELECT tconst FROM episodes WHERE tconst IS NOT NULL AND parent_tconst IN (FROM adult)
), judged AS (
    SELECT 'name_basics' AS table_name, false AS is_removed, list_has_any(
        [trim(item, ' ') FOR item IN string_split(known_for_titles, ',')], (SELECT list(tconst) FROM barred)
    ) AS is_edited FROM people
    UNION ALL SELECT 'title_akas', tconst IN (FROM barred), false FROM akas
    UNION ALL SELECT 'title_basics', tconst IN (FROM barred), false FROM all_titles
    UNION ALL SELECT 'title_crew', tconst IN (FROM barred), false FROM crew
    UNION ALL SELECT 'title_episode', tconst IN (FROM barred) OR parent_tconst IN (FROM barred), false FROM episodes
    UNION ALL SELECT 'title_principals', tconst IN (FROM barred), false FROM all_credits
    UNION ALL SELECT 'title_ratings', tconst IN (FROM barred), false FROM ratings
), names AS (
    SELECT unnest([
        'name_basics', 'title_akas', 'title_basics', 'title_crew', 'title_episode', 'title_principals', 'title_ratings'
    ]) AS table_name
)
SELECT names.table_name, count(judged.table_name) FILTER (is_removed IS NOT true) AS kept_rows,
       count(*) FILTER (is_removed) AS removed_rows, count(*) FILTER (is_edited) AS edited_rows
FROM names LEFT JOIN judged ON names.table_name = judged.table_name GROUP BY ALL
