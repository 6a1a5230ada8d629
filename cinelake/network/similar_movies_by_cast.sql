WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY tconst) AS cast_size
    FROM casts WHERE tconst IN (SELECT tconst FROM titles WHERE title_type = 'Movie')
), candidates AS (
    SELECT a.tconst, b.tconst AS similar_tconst, count(*) AS shared_performers,
           count(*) / (min(a.cast_size + b.cast_size) - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.nconst = b.nconst AND a.tconst <> b.tconst
    GROUP BY a.tconst, b.tconst HAVING count(*) >= 2
)
SELECT tconst,
       (row_number() OVER (PARTITION BY tconst ORDER BY similarity DESC, similar_tconst))::INTEGER AS similarity_rank,
       similar_tconst, shared_performers, similarity
FROM candidates QUALIFY similarity_rank <= 5
