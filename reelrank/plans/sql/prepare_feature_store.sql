-- uses: rated_catalog, holdout_split, movie_popularity, content_features
-- A digest of the processed tables per catalog movie.
SELECT movie_id, clean_title, release_year, tag_text, train_count, test_count, weighted_rating,
       coalesce(feature_count, 0) AS feature_count, coalesce(feature_sum, 0) AS feature_sum
FROM rated_catalog
JOIN movie_popularity USING (movie_id)
JOIN (
    SELECT movie_id, count(*) FILTER (split = 'train') AS train_count, count(*) FILTER (split = 'test') AS test_count
    FROM holdout_split GROUP BY movie_id
) USING (movie_id)
LEFT JOIN (
    SELECT movie_id, count(*) AS feature_count, sum(value) AS feature_sum FROM content_features GROUP BY movie_id
) USING (movie_id)
