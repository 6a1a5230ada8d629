WITH keys(table_name, record_id, ordering, row_count, variant_count) AS (
    SELECT 'name_basics', nconst, NULL, count(*), count(DISTINCT people) FROM people GROUP BY nconst
    UNION ALL
    SELECT 'title_akas', tconst, ordering, count(*), count(DISTINCT akas) FROM akas
    WHERE ordering IS NOT NULL GROUP BY tconst, ordering
    UNION ALL
    SELECT 'title_basics', tconst, NULL, count(*), count(DISTINCT all_titles) FROM all_titles GROUP BY tconst
    UNION ALL
    SELECT 'title_crew', tconst, NULL, count(*), count(DISTINCT crew) FROM crew GROUP BY tconst
    UNION ALL
    SELECT 'title_episode', tconst, NULL, count(*), count(DISTINCT episodes) FROM episodes GROUP BY tconst
    UNION ALL
    SELECT 'title_principals', tconst, ordering, count(*), count(DISTINCT all_credits) FROM all_credits
    WHERE ordering IS NOT NULL GROUP BY tconst, ordering
    UNION ALL
    SELECT 'title_ratings', tconst, NULL, count(*), count(DISTINCT ratings) FROM ratings GROUP BY tconst
)
SELECT * FROM keys WHERE record_id IS NOT NULL AND row_count > 1
