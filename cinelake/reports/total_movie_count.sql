SELECT count(*) AS num_of_films, count(*) FILTER (title_type = 'Movie') AS num_of_movies FROM facts
