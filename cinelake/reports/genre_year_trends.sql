WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY start_year) AS year_titles
    FROM (SELECT tconst, min(start_year) AS start_year FROM titles GROUP BY tconst) JOIN best_ratings USING (tconst)
    WHERE start_year IS NOT NULL
), yearly AS (
    SELECT genre, start_year, count(*) AS title_count, count(*) / min(year_titles) AS year_share,
           sum(average_rating * number_of_votes) / sum(number_of_votes) AS weighted_rating
    FROM used JOIN title_genres USING (tconst) GROUP BY genre, start_year
)
SELECT this.*, coalesce(earlier.title_count, 0) AS previous_year_count
FROM yearly this
LEFT JOIN yearly earlier ON earlier.genre = this.genre AND earlier.start_year = this.start_year::BIGINT - 1
