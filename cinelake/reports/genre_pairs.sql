WITH sized AS (SELECT *, count(*) OVER (PARTITION BY genre) AS genre_titles FROM title_genres)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS title_count,
       count(*) * (SELECT count(DISTINCT tconst) FROM title_genres) / min(a.genre_titles * b.genre_titles) AS lift
FROM sized a JOIN sized b ON a.tconst = b.tconst AND a.genre < b.genre
GROUP BY a.genre, b.genre
