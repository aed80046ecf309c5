-- uses: served_ranks, movie_popularity
-- Popularity bias and coverage of each logged recommender.
WITH slots AS (SELECT * FROM served_ranks LEFT JOIN movie_popularity USING (movie_id)),
lists AS (
    SELECT recommender, avg(coalesce(rating_count, 0)) AS counts, avg(coalesce(rating_mean, 0)) AS means,
           avg(coalesce(weighted_rating, 0)) AS weighted,
           avg((coalesce(rating_count, 0) >= (SELECT quantile_cont(rating_count, 0.8) FROM movie_popularity))::INTEGER)
               AS popular
    FROM slots GROUP BY recommender, user_id
),
covered AS (
    SELECT recommender, count(DISTINCT movie_id) / (SELECT count(*) FROM movie_popularity) AS coverage
    FROM slots WHERE rating_count IS NOT NULL GROUP BY recommender
)
SELECT recommender, count(*) AS list_count, avg(counts) AS avg_rating_count, avg(means) AS avg_rating_mean,
       avg(weighted) AS avg_weighted_rating, avg(popular) AS popular_item_ratio,
       coalesce(max(coverage), 0) AS recommended_catalog_coverage
FROM lists LEFT JOIN covered USING (recommender)
GROUP BY recommender
