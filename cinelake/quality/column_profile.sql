WITH cells AS (
    SELECT 'name_basics' AS table_name, to_json(name_basics) AS line FROM name_basics
    UNION ALL
    SELECT 'title_akas' AS table_name, to_json(title_akas) AS line FROM title_akas
    UNION ALL
    SELECT 'title_basics' AS table_name, to_json(title_basics) AS line FROM title_basics
    UNION ALL
    SELECT 'title_crew' AS table_name, to_json(title_crew) AS line FROM title_crew
    UNION ALL
    SELECT 'title_episode' AS table_name, to_json(title_episode) AS line FROM title_episode
    UNION ALL
    SELECT 'title_principals' AS table_name, to_json(title_principals) AS line FROM title_principals
    UNION ALL
    SELECT 'title_ratings' AS table_name, to_json(title_ratings) AS line FROM title_ratings
), declared AS (
    SELECT 'name_basics' AS table_name, column_name, column_type FROM (DESCRIBE name_basics)
    UNION ALL
    SELECT 'title_akas' AS table_name, column_name, column_type FROM (DESCRIBE title_akas)
    UNION ALL
    SELECT 'title_basics' AS table_name, column_name, column_type FROM (DESCRIBE title_basics)
    UNION ALL
    SELECT 'title_crew' AS table_name, column_name, column_type FROM (DESCRIBE title_crew)
    UNION ALL
    SELECT 'title_episode' AS table_name, column_name, column_type FROM (DESCRIBE title_episode)
    UNION ALL
    SELECT 'title_principals' AS table_name, column_name, column_type FROM (DESCRIBE title_principals)
    UNION ALL
    SELECT 'title_ratings' AS table_name, column_name, column_type FROM (DESCRIBE title_ratings)
), texts AS (
    SELECT declared.*, line, nullif(nullif(json_extract_string(line, column_name), ''), '\N') AS cell
    FROM declared LEFT JOIN cells USING (table_name)
)
SELECT table_name, column_name, count(line) AS row_count, count(line) - count(cell) AS missing_count,
       CASE WHEN column_type = 'VARCHAR' THEN count(DISTINCT cell)
            ELSE count(DISTINCT try_cast(cell AS DOUBLE)) END AS distinct_count,
       CASE WHEN column_type = 'VARCHAR' THEN max(length(cell))::INTEGER END AS max_length
FROM texts GROUP BY table_name, column_name, column_type
