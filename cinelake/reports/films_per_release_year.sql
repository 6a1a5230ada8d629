SELECT start_year, count(*) AS num_of_films FROM facts GROUP BY start_year
