WITH rated AS (
    SELECT *, (number_of_votes * average_rating + 1000 * avg(average_rating) OVER ())
              / (number_of_votes::DOUBLE + 1000) AS score
    FROM best_ratings WHERE tconst IN (SELECT tconst FROM titles WHERE title_type = 'Movie')
), movie_genres AS (
    SELECT DISTINCT tconst, unnest(string_split(genres, ',')) AS genre FROM titles WHERE title_type = 'Movie'
)
SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY score DESC, tconst))::INTEGER AS genre_rank,
       tconst, average_rating, number_of_votes, score
FROM rated JOIN movie_genres USING (tconst)
WHERE genre <> ''
QUALIFY genre_rank <= 10
