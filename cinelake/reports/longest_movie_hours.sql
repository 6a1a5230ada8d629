SELECT max(runtime_minutes) AS longest_minutes, max(runtime_minutes) / 60 AS longest_hours
FROM facts WHERE title_type = 'Movie'
