-- uses: item_cf_scores, content_scores, popularity_scores
-- The three parts of a hybrid side by side.
SELECT user_id, movie_id, i.seen, i.score AS cf_score, c.score AS content_score, p.score AS popularity_score
FROM item_cf_scores i
JOIN content_scores c USING (user_id, movie_id)
JOIN popularity_scores p USING (user_id, movie_id)
