-- uses: clean_ratings
-- Five folds, dealt in time order.
SELECT *, ((row_number() OVER (PARTITION BY user_id ORDER BY rated_at NULLS LAST, movie_id) - 1) % 5)::INTEGER AS fold
FROM clean_ratings
