-- The cleaned tables, marts and one-row-per-thing views on which the statements of the queries build.
WITH all_titles AS (
    SELECT nullif(nullif(tconst, ''), '\N') AS tconst,
           nullif(nullif(titleType, ''), '\N') AS title_type,
           nullif(nullif(primaryTitle, ''), '\N') AS primary_title,
           nullif(nullif(originalTitle, ''), '\N') AS original_title,
           isAdult AS is_adult, startYear AS start_year, endYear AS end_year, runtimeMinutes AS runtime_minutes,
           nullif(nullif(genres, ''), '\N') AS genres,
           'https://catalogue.example/title/' || nullif(title_basics.tconst, '') AS title_link
    FROM title_basics
), all_prior_titles AS (
    SELECT nullif(nullif(tconst, ''), '\N') AS tconst,
           nullif(nullif(titleType, ''), '\N') AS title_type,
           nullif(nullif(primaryTitle, ''), '\N') AS primary_title,
           nullif(nullif(originalTitle, ''), '\N') AS original_title,
           isAdult AS is_adult, startYear AS start_year, endYear AS end_year, runtimeMinutes AS runtime_minutes,
           nullif(nullif(genres, ''), '\N') AS genres
    FROM title_basics_prior
), titles AS (
    SELECT * REPLACE (upper(title_type[1]) || title_type[2:] AS title_type)
    FROM all_titles t WHERE t.title_type IN ('movie', 'tvSeries', 'tvMiniSeries', 'tvMovie', 'video')
), prior_titles AS (
    SELECT * REPLACE (upper(title_type[1]) || title_type[2:] AS title_type)
    FROM all_prior_titles t WHERE t.title_type IN ('movie', 'tvSeries', 'tvMiniSeries', 'tvMovie', 'video')
), ratings AS (
    SELECT nullif(nullif(tconst, ''), '\N') AS tconst, averageRating AS average_rating, numVotes AS number_of_votes
    FROM title_ratings
), people AS (
    SELECT nullif(nullif(nconst, ''), '\N') AS nconst,
           nullif(nullif(primaryName, ''), '\N') AS primary_name,
           birthYear AS birth_year, deathYear AS death_year,
           nullif(nullif(primaryProfession, ''), '\N') AS primary_profession,
           nullif(nullif(knownForTitles, ''), '\N') AS known_for_titles
    FROM name_basics
), akas AS (
    SELECT nullif(nullif(titleId, ''), '\N') AS tconst, ordering,
           nullif(nullif(title, ''), '\N') AS title,
           nullif(nullif(region, ''), '\N') AS region,
           nullif(nullif(language, ''), '\N') AS language,
           nullif(nullif(types, ''), '\N') AS types,
           nullif(nullif(attributes, ''), '\N') AS attributes,
           isOriginalTitle AS is_original_title
    FROM title_akas
), crew AS (
    SELECT nullif(nullif(tconst, ''), '\N') AS tconst,
           nullif(nullif(directors, ''), '\N') AS directors,
           nullif(nullif(writers, ''), '\N') AS writers
    FROM title_crew
), episodes AS (
    SELECT nullif(nullif(tconst, ''), '\N') AS tconst,
           nullif(nullif(parentTconst, ''), '\N') AS parent_tconst,
           seasonNumber AS season_number, episodeNumber AS episode_number
    FROM title_episode
), all_credits AS (
    SELECT nullif(nullif(tconst, ''), '\N') AS tconst, ordering,
           nullif(nullif(nconst, ''), '\N') AS nconst,
           nullif(nullif(category, ''), '\N') AS category,
           nullif(nullif(job, ''), '\N') AS job,
           nullif(nullif(characters, ''), '\N') AS characters
    FROM title_principals
), cleaned_credits AS (
    SELECT * EXCLUDE (job) FROM all_credits WHERE starts_with(category, 'act')
), history AS (
    SELECT nullif(nullif(tconst, ''), '\N') AS tconst, averageRating AS average_rating, numVotes AS number_of_votes,
           dumpDate AS dump_date, loadedAt AS loaded_at
    FROM rating_history
), prior_ratings AS (
    SELECT tconst, average_rating, number_of_votes FROM history WHERE dump_date = (SELECT max(dump_date) FROM history)
), facts AS (
    SELECT titles.* EXCLUDE (title_link), average_rating, number_of_votes, title_link
    FROM titles JOIN ratings USING (tconst)
), genre_counts AS (
    SELECT genres_name, count(*) AS num_of_films
    FROM (SELECT tconst, unnest(string_split(genres, ',')) AS genres_name FROM facts) JOIN facts USING (tconst)
    GROUP BY genres_name
), title_genres AS (
    SELECT DISTINCT * FROM (SELECT tconst, unnest(string_split(genres, ',')) AS genre FROM titles)
    WHERE tconst IS NOT NULL AND genre <> ''
), title_names AS (
    SELECT tconst, min(primary_title) AS primary_title FROM all_titles WHERE tconst IS NOT NULL GROUP BY tconst
), best_ratings AS (
    SELECT * FROM ratings
    WHERE tconst IS NOT NULL AND average_rating BETWEEN 1 AND 10 AND number_of_votes > 0
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY number_of_votes DESC, average_rating DESC) = 1
), readings AS (
    SELECT * FROM history
    WHERE tconst IS NOT NULL AND average_rating BETWEEN 1 AND 10 AND number_of_votes > 0
    QUALIFY row_number() OVER (
        PARTITION BY tconst, dump_date ORDER BY loaded_at DESC, number_of_votes DESC, average_rating DESC
    ) = 1
), acting AS (
    SELECT * FROM cleaned_credits WHERE tconst IS NOT NULL AND nconst IS NOT NULL
), casts AS (
    SELECT DISTINCT tconst, nconst FROM acting
), directed AS (
    SELECT DISTINCT * FROM (SELECT tconst, trim(unnest(string_split(directors, ',')), ' ') AS nconst FROM crew)
    WHERE tconst IS NOT NULL AND nconst <> ''
)
