-- uses: usable_ratings
-- Movies by their number of ratings.
SELECT movie_id, count(*) AS rating_count, avg(rating) AS rating_mean, row_number() OVER most_rated AS rank,
       sum(count(*)) OVER most_rated / sum(count(*)) OVER () AS cumulative_share,
       row_number() OVER most_rated <= count(*) OVER () // 5 AS in_head
FROM usable_ratings
GROUP BY movie_id
WINDOW most_rated AS (ORDER BY count(*) DESC, movie_id)
