SELECT tconst, average_rating, number_of_votes, dump_date, min(dump_date) OVER (PARTITION BY tconst) AS first_dump_date
FROM readings QUALIFY dump_date = max(dump_date) OVER (PARTITION BY tconst)
