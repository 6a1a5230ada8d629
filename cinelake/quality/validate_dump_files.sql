WITH layouts(sourceName, column_names) AS (
    VALUES ('name.basics', 'nconst primaryName birthYear deathYear primaryProfession knownForTitles'),
           ('title.akas', 'titleId ordering title region language types attributes isOriginalTitle'),
           ('title.basics',
            'tconst titleType primaryTitle originalTitle isAdult startYear endYear runtimeMinutes genres'),
           ('title.crew', 'tconst directors writers'),
           ('title.episode', 'tconst parentTconst seasonNumber episodeNumber'),
           ('title.principals', 'tconst ordering nconst category job characters'),
           ('title.ratings', 'tconst averageRating numVotes')
)
SELECT fileId AS file_id, sourceName AS source_name,
       CASE WHEN column_names IS NOT NULL THEN replace(sourceName, '.', '_') END AS table_name,
       count(*) FILTER (lineNumber <> 1) AS data_lines,
       CASE WHEN column_names IS NULL THEN 'unknown_source'
            WHEN count(*) FILTER (lineNumber = 1 AND lineText = replace(column_names, ' ', chr(9))) = 0
                THEN 'bad_header'
            WHEN data_lines = 0 THEN 'empty'
            ELSE 'ok' END AS status
FROM dump_lines LEFT JOIN layouts USING (sourceName)
GROUP BY fileId, sourceName, column_names
