-- uses: merge_rating_updates, clean_movies
-- The popularity figures, recomputed from all merged ratings.
WITH listed AS (SELECT * FROM clean_movies SEMI JOIN merge_rating_updates USING (movie_id)),
merged AS (SELECT * FROM merge_rating_updates),
counts AS (
    SELECT movie_id, count(rating) AS v, avg(rating) AS r
    FROM listed LEFT JOIN merged USING (movie_id) GROUP BY movie_id
),
priors AS (
    SELECT *, (SELECT avg(rating) FROM merged) AS c, (SELECT greatest(quantile_cont(v, 0.6), 1) FROM counts) AS m,
           min(v) OVER () AS fewest, max(v) OVER () AS most
    FROM counts
)
SELECT movie_id, v AS rating_count, coalesce(r, c) AS rating_mean,
       (v * coalesce(r, c) + m * c) / (v + m) AS weighted_rating,
       if(most = fewest, 0, (ln(1 + v) - ln(1 + fewest)) / (ln(1 + most) - ln(1 + fewest))) AS popularity_score,
       added_ratings
FROM priors
JOIN (SELECT movie_id, count(*) FILTER (outcome = 'inserted') AS added_ratings FROM merged GROUP BY 1) USING (movie_id)
