-- uses: train_ratings, movie_popularity
-- Every train user with every catalog movie, and whether they have seen it.
SELECT user_id, movie_id, weighted_rating, t.rating IS NOT NULL AS seen
FROM (SELECT user_id, movie_id, weighted_rating FROM (SELECT DISTINCT user_id FROM train_ratings), movie_popularity)
LEFT JOIN train_ratings t USING (user_id, movie_id)
