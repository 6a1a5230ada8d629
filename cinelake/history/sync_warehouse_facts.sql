SELECT * EXCLUDE (is_today), count(*) FILTER (NOT is_today) AS copies_before, count(*) FILTER (is_today) AS copies_after
FROM (
    SELECT *, true AS is_today FROM facts
    UNION ALL
    SELECT *, 'https://catalogue.example/title/' || tconst, false FROM prior_titles JOIN prior_ratings USING (tconst)
)
GROUP BY ALL HAVING copies_before <> copies_after
