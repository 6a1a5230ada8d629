SELECT dump_date, title_type, count(*) AS num_of_films, sum(number_of_votes)::BIGINT AS total_votes,
       avg(average_rating) AS mean_rating
FROM readings JOIN titles USING (tconst)
WHERE dump_date >= (SELECT max(dump_date) - 9 FROM history)
GROUP BY dump_date, title_type
