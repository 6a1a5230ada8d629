SELECT title_type, count(*) AS num_of_films, 100 * count(*) / (SELECT count(*) FROM facts) AS share_percent
FROM facts GROUP BY title_type
