WITH outcomes AS (
    SELECT title_type AS raw_type, rating_rows,
           CASE WHEN coalesce(title_type, '') NOT IN ('movie', 'tvSeries', 'tvMiniSeries', 'tvMovie', 'video')
                    THEN 'type_dropped'
                WHEN tconst IS NULL THEN 'missing_key'
                WHEN rating_rows IS NULL THEN 'unrated'
                ELSE 'published' END AS outcome
    FROM all_titles LEFT JOIN (SELECT tconst, count(*) AS rating_rows FROM ratings GROUP BY tconst) USING (tconst)
)
SELECT raw_type, outcome, count(*) AS title_rows,
       sum(CASE WHEN outcome = 'published' THEN rating_rows ELSE 0 END)::BIGINT AS fact_rows
FROM outcomes GROUP BY raw_type, outcome
