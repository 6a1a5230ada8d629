SELECT grouping(title_type, start_year, is_adult)::INTEGER AS rolled_up, title_type, start_year, is_adult,
       count(*) AS num_of_films, sum(number_of_votes)::BIGINT AS total_votes, max(runtime_minutes) AS longest_minutes
FROM facts GROUP BY CUBE (title_type, start_year, is_adult) HAVING count(*) > 0
