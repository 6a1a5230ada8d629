WITH sized AS (SELECT *, count(*) OVER (PARTITION BY nconst) AS title_count FROM casts)
SELECT a.nconst AS nconst_a, b.nconst AS nconst_b, count(*) AS shared_titles,
       count(*) / (min(a.title_count + b.title_count) - count(*)) AS overlap
FROM sized a JOIN sized b ON a.tconst = b.tconst AND a.nconst < b.nconst
GROUP BY a.nconst, b.nconst HAVING count(*) >= 2
