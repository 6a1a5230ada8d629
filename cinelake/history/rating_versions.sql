WITH starts AS (
    SELECT * FROM readings
    QUALIFY average_rating IS DISTINCT FROM lag(average_rating) OVER (PARTITION BY tconst ORDER BY dump_date)
)
SELECT tconst, dump_date AS valid_from, lead(dump_date) OVER (PARTITION BY tconst ORDER BY dump_date) AS valid_to,
       valid_to IS NULL AS is_current, average_rating, number_of_votes AS first_votes
FROM starts
