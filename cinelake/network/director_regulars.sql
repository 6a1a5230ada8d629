SELECT d.nconst AS director_nconst,
       (row_number() OVER (PARTITION BY d.nconst ORDER BY count(*) DESC, p.nconst))::INTEGER AS regular_rank,
       p.nconst AS performer_nconst, count(*) AS shared_titles, count(*) / min(d.title_count) AS title_share
FROM (SELECT *, count(*) OVER (PARTITION BY nconst) AS title_count FROM directed) d
JOIN casts p ON p.tconst = d.tconst AND p.nconst <> d.nconst
GROUP BY d.nconst, p.nconst
QUALIFY regular_rank <= 3
