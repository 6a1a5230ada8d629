WITH lives AS (
    SELECT nconst, (floor(min(birth_year) / 10) * 10)::INTEGER AS birth_decade, count(death_year) > 0 AS is_deceased
    FROM people GROUP BY nconst
), trades AS (
    SELECT DISTINCT nconst, trim(unnest(string_split(primary_profession, ',')), ' ') AS profession FROM people
)
SELECT profession, birth_decade, count(*) AS people_count, count(*) FILTER (is_deceased) AS deceased_count
FROM trades JOIN lives USING (nconst) WHERE profession <> '' GROUP BY profession, birth_decade
