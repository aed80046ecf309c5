-- uses: holdout_split
-- The train side of the hold-out split.
SELECT user_id, movie_id, rating, rated_at FROM holdout_split WHERE split = 'train'
