WITH calendar AS (
    SELECT tconst,
           unnest(generate_series(min(dump_date), (SELECT max(dump_date) FROM history), INTERVAL 1 DAY))::DATE AS day
    FROM readings GROUP BY tconst
)
SELECT calendar.tconst, day AS dump_date, average_rating, number_of_votes,
       (day - readings.dump_date)::INTEGER AS days_stale
FROM calendar ASOF JOIN readings ON calendar.tconst = readings.tconst AND day >= readings.dump_date
WHERE days_stale <= 7
