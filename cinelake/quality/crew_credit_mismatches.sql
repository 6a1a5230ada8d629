WITH credited AS (
    SELECT tconst, nconst FROM all_credits WHERE category = 'director' AND nconst IS NOT NULL
), one_sided AS (
    SELECT *, 'crew' AS only_in FROM (FROM directed EXCEPT FROM credited)
    UNION ALL
    SELECT *, 'credits' FROM (FROM credited EXCEPT FROM directed)
)
SELECT * FROM one_sided WHERE tconst IN (SELECT tconst FROM directed INTERSECT SELECT tconst FROM credited)
