WITH described AS (
    SELECT 'name_basics' AS table_name, row_number() OVER () AS column_position, column_name, column_type,
           (SELECT count(*) FROM name_basics) AS row_count
    FROM (DESCRIBE name_basics)
    UNION ALL
    SELECT 'title_akas' AS table_name, row_number() OVER () AS column_position, column_name, column_type,
           (SELECT count(*) FROM title_akas) AS row_count
    FROM (DESCRIBE title_akas)
    UNION ALL
    SELECT 'title_basics' AS table_name, row_number() OVER () AS column_position, column_name, column_type,
           (SELECT count(*) FROM title_basics) AS row_count
    FROM (DESCRIBE title_basics)
    UNION ALL
    SELECT 'title_crew' AS table_name, row_number() OVER () AS column_position, column_name, column_type,
           (SELECT count(*) FROM title_crew) AS row_count
    FROM (DESCRIBE title_crew)
    UNION ALL
    SELECT 'title_episode' AS table_name, row_number() OVER () AS column_position, column_name, column_type,
           (SELECT count(*) FROM title_episode) AS row_count
    FROM (DESCRIBE title_episode)
    UNION ALL
    SELECT 'title_principals' AS table_name, row_number() OVER () AS column_position, column_name, column_type,
           (SELECT count(*) FROM title_principals) AS row_count
    FROM (DESCRIBE title_principals)
    UNION ALL
    SELECT 'title_ratings' AS table_name, row_number() OVER () AS column_position, column_name, column_type,
           (SELECT count(*) FROM title_ratings) AS row_count
    FROM (DESCRIBE title_ratings)
)
SELECT table_name, replace(table_name, '_', '.') AS source_name, column_position::INTEGER AS column_position,
       column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE 'double' END AS data_type,
       row_count
FROM described
