WITH written AS (
    SELECT DISTINCT * FROM (SELECT tconst, trim(unnest(string_split(writers, ',')), ' ') AS nconst FROM crew)
    WHERE tconst IS NOT NULL AND nconst <> ''
), audiences AS (
    SELECT nconst, sum(number_of_votes)::BIGINT AS votes,
           first(tconst ORDER BY number_of_votes DESC, tconst) AS top_tconst
    FROM (FROM casts UNION FROM directed UNION FROM written) JOIN best_ratings USING (tconst) GROUP BY nconst
), persons AS (
    SELECT nconst, min(primary_name) AS primary_name, min(birth_year) AS birth_year, max(death_year) AS death_year
    FROM people WHERE nconst IS NOT NULL GROUP BY nconst
)
SELECT persons.*,
       (SELECT count(*) FROM casts WHERE casts.nconst = persons.nconst) AS titles_acted,
       (SELECT count(*) FROM directed WHERE directed.nconst = persons.nconst) AS titles_directed,
       (SELECT count(*) FROM written WHERE written.nconst = persons.nconst) AS titles_written,
       coalesce(votes, 0) AS total_votes, top_tconst
FROM persons LEFT JOIN audiences USING (nconst)
