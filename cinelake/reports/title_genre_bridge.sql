SELECT tconst, generate_subscripts(items, 1)::INTEGER AS genre_position, unnest(items) AS genre
FROM (SELECT tconst, string_split(genres, ',') AS items FROM facts)
