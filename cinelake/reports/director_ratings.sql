SELECT nconst, count(*) AS title_count, sum(number_of_votes)::BIGINT AS total_votes,
       sum(average_rating * number_of_votes) / sum(number_of_votes) AS weighted_rating,
       rank() OVER (ORDER BY sum(number_of_votes) DESC) AS audience_rank
FROM directed JOIN best_ratings USING (tconst)
WHERE tconst IN (SELECT tconst FROM titles)
GROUP BY nconst
