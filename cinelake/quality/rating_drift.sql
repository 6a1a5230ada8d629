WITH stated AS (
    SELECT * FROM history WHERE tconst IS NOT NULL AND isfinite(average_rating)
    QUALIFY row_number() OVER (
        PARTITION BY tconst, dump_date ORDER BY loaded_at DESC, number_of_votes DESC NULLS LAST, average_rating DESC
    ) = 1
), days AS (
    SELECT dump_date, count(tconst) AS title_count,
           count(*) FILTER (average_rating NOT BETWEEN 1 AND 10) AS off_scale_count,
           avg(average_rating) AS mean_rating, lag(dump_date) OVER (ORDER BY dump_date) AS previous_date
    FROM (SELECT DISTINCT dump_date FROM history) LEFT JOIN stated USING (dump_date) GROUP BY dump_date
), counts AS (
    SELECT dump_date, if(average_rating > 10, 11, greatest(floor(average_rating), 0)) AS star, count(*) AS titles
    FROM stated GROUP BY ALL
), shares AS (
    SELECT dump_date, star, (coalesce(titles, 0) + 0.5::DOUBLE) / (title_count + 6) AS share
    FROM (SELECT *, unnest(range(0, 12)) AS star FROM days) LEFT JOIN counts USING (dump_date, star)
)
SELECT days.*, (
    SELECT sum((later.share - earlier.share) * ln(later.share / earlier.share))
    FROM shares later JOIN shares earlier USING (star)
    WHERE later.dump_date = days.dump_date AND earlier.dump_date = days.previous_date
) AS stability_index
FROM days
