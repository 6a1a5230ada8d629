SELECT title_type, (floor(start_year / 10) * 10)::INTEGER AS decade, count(*) AS num_of_films,
       quantile_cont(runtime_minutes::DOUBLE, 0.1) AS p10_minutes,
       quantile_cont(runtime_minutes::DOUBLE, 0.5) AS median_minutes,
       quantile_cont(runtime_minutes::DOUBLE, 0.9) AS p90_minutes
FROM facts WHERE runtime_minutes > 0 GROUP BY ALL
