-- uses: favorite_shares, content_features
-- Each user's rating-weighted mean content.
SELECT user_id, feature, sum(share * c.value) AS value
FROM favorite_shares JOIN content_features c USING (movie_id)
GROUP BY user_id, feature
HAVING round(sum(share * c.value), 9) <> 0
