-- uses: catalog_movies, train_ratings
-- Count, mean, smoothed rating and popularity score of each catalog movie.
WITH counts AS (
    SELECT movie_id, count(rating) AS v, avg(rating) AS r
    FROM catalog_movies LEFT JOIN train_ratings USING (movie_id) GROUP BY movie_id
),
priors AS (
    SELECT *, (SELECT avg(rating) FROM train_ratings) AS c,
           (SELECT greatest(quantile_cont(v, 0.6), 1) FROM counts) AS m,
           min(v) OVER () AS fewest, max(v) OVER () AS most
    FROM counts
)
SELECT movie_id, v AS rating_count, coalesce(r, c) AS rating_mean,
       (v * coalesce(r, c) + m * c) / (v + m) AS weighted_rating,
       if(most = fewest, 0, (ln(1 + v) - ln(1 + fewest)) / (ln(1 + most) - ln(1 + fewest))) AS popularity_score
FROM priors
