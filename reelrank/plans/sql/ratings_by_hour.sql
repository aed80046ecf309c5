-- uses: dated_ratings
-- Ratings per hour of the day.
SELECT hour(moment)::INTEGER AS hour_of_day, count(*) AS rating_count FROM dated_ratings GROUP BY 1
