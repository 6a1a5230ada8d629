SELECT genres_name, num_of_films, count(DISTINCT tconst) AS title_count,
       100.0::DOUBLE * (num_of_films - title_count) / title_count AS surplus_percent
FROM (SELECT tconst, unnest(string_split(genres, ',')) AS genres_name FROM facts) JOIN genre_counts USING (genres_name)
GROUP BY genres_name, num_of_films
