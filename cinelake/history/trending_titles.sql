WITH aged AS (
    SELECT *, (SELECT max(dump_date) FROM history) - dump_date AS age FROM readings
), gains AS (
    SELECT tconst, arg_max(number_of_votes, dump_date) FILTER (age >= 7) AS votes_before,
           max(number_of_votes) FILTER (age = 0) AS votes_now, votes_now - votes_before AS vote_gain
    FROM aged GROUP BY tconst
)
SELECT (row_number() OVER (ORDER BY vote_gain DESC, tconst))::INTEGER AS trend_rank,
       tconst, primary_title, votes_before, votes_now, vote_gain
FROM gains LEFT JOIN title_names USING (tconst)
WHERE vote_gain > 0
QUALIFY trend_rank <= 100
