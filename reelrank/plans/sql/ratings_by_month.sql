-- uses: dated_ratings
-- Ratings per calendar month.
SELECT strftime(moment, '%Y-%m') AS month, count(*) AS rating_count FROM dated_ratings GROUP BY 1
