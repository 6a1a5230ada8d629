WITH mentions(source_column, id) AS (
    SELECT 'title_akas.titleId', tconst FROM akas
    UNION ALL SELECT 'title_crew.tconst', tconst FROM crew
    UNION ALL SELECT 'title_episode.tconst', tconst FROM episodes
    UNION ALL SELECT 'title_episode.parentTconst', parent_tconst FROM episodes
    UNION ALL SELECT 'title_principals.tconst', tconst FROM all_credits
    UNION ALL SELECT 'title_ratings.tconst', tconst FROM ratings
    UNION ALL SELECT 'name_basics.knownForTitles', trim(unnest(string_split(known_for_titles, ',')), ' ') FROM people
    UNION ALL SELECT 'title_principals.nconst', nconst FROM all_credits
    UNION ALL SELECT 'title_crew.directors', trim(unnest(string_split(directors, ',')), ' ') FROM crew
    UNION ALL SELECT 'title_crew.writers', trim(unnest(string_split(writers, ',')), ' ') FROM crew
), sources(source_column, kind) AS (
    VALUES ('title_akas.titleId', 'title'),
           ('title_crew.tconst', 'title'),
           ('title_episode.tconst', 'title'),
           ('title_episode.parentTconst', 'title'),
           ('title_principals.tconst', 'title'),
           ('title_ratings.tconst', 'title'),
           ('name_basics.knownForTitles', 'title'),
           ('title_principals.nconst', 'person'),
           ('title_crew.directors', 'person'),
           ('title_crew.writers', 'person')
), targets(kind, id) AS (
    SELECT 'title', tconst FROM all_titles UNION SELECT 'person', nconst FROM people
)
SELECT s.source_column, count(m.id) AS reference_count, count(m.id) FILTER (t.id IS NULL) AS orphan_count,
       count(DISTINCT m.id) FILTER (t.id IS NULL) AS orphan_ids
FROM sources s
LEFT JOIN mentions m ON m.source_column = s.source_column AND m.id <> ''
LEFT JOIN targets t ON t.kind = s.kind AND t.id = m.id
GROUP BY s.source_column
