-- uses: usable_ratings, movie_long_tail
-- One row on the raw data.
WITH overall AS (
    SELECT count(*) AS rating_count, count(DISTINCT user_id) AS user_count, count(DISTINCT movie_id) AS movie_count,
           1 - rating_count / nullif(user_count * movie_count, 0) AS sparsity, avg(rating) AS rating_mean,
           median(rating) AS rating_median, stddev_samp(rating) AS rating_std, avg((rating >= 4)::INTEGER) AS high_share
    FROM usable_ratings
),
per_user AS (
    SELECT avg(n) AS user_mean, median(n) AS user_median, min(n) AS user_min, max(n) AS user_max,
           avg((n = 1)::INTEGER) AS single_user_share
    FROM (SELECT count(*) AS n FROM usable_ratings GROUP BY user_id)
),
per_movie AS (
    SELECT max(rating_count) AS movie_max, avg((rating_count = 1)::INTEGER) AS single_movie_share,
           sum(if(in_head, rating_count, 0)) / sum(rating_count) AS head_share
    FROM movie_long_tail
),
pieces AS (
    SELECT avg(n) AS genres_mean, max(n)::INTEGER AS genres_max
    FROM (SELECT len(string_split(genres, '|')) AS n FROM movies)
),
tagged AS (SELECT count(movie_id) / nullif(count(DISTINCT movie_id), 0) AS tags_per_movie FROM movie_tags)
SELECT * FROM overall, per_user, per_movie, pieces, tagged
