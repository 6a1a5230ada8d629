WITH prior_facts AS (
    SELECT genres, count(*) OVER (PARTITION BY tconst) AS title_facts FROM prior_titles JOIN ratings USING (tconst)
), prior_counts AS (
    SELECT genres_name, sum(title_facts)::BIGINT AS films
    FROM (SELECT unnest(string_split(genres, ',')) AS genres_name, title_facts FROM prior_facts) GROUP BY genres_name
)
SELECT genres_name, coalesce(films, 0) AS previous_films, coalesce(today.num_of_films, 0) AS num_of_films,
       coalesce(today.num_of_films, 0) - coalesce(films, 0) AS films_change
FROM prior_counts FULL JOIN genre_counts today USING (genres_name)
