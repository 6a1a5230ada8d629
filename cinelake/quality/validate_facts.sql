WITH broken AS (
    SELECT tconst, unnest([
        CASE WHEN is_adult NOT IN (0, 1) THEN 'adult_flag' END,
        CASE WHEN start_year NOT BETWEEN 1870 AND 2040 THEN 'start_year' END,
        CASE WHEN end_year < start_year THEN 'end_before_start' END,
        CASE WHEN runtime_minutes NOT BETWEEN 1 AND 1440 THEN 'runtime' END,
        CASE WHEN average_rating NOT BETWEEN 1 AND 10 THEN 'rating' END,
        CASE WHEN number_of_votes < 1 THEN 'votes' END,
        CASE WHEN regexp_matches(',' || genres || ',', ',,|, | ,')
               OR list_unique(string_split(genres, ',')) < len(string_split(genres, ',')) THEN 'genre_list' END
    ]) AS rule_name
    FROM facts
)
SELECT tconst, rule_name, count(*) AS fact_count FROM broken WHERE rule_name IS NOT NULL GROUP BY ALL
