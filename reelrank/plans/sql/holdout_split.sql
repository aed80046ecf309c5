-- uses: clean_ratings
-- Each user's latest well-rated movie is held out, given three ratings.
SELECT *,
       CASE WHEN rating >= 4 AND count(*) OVER (PARTITION BY user_id) >= 3 AND row_number() OVER (
                PARTITION BY user_id, rating >= 4 ORDER BY rated_at DESC NULLS FIRST, movie_id DESC) = 1
            THEN 'test' ELSE 'train' END AS split
FROM clean_ratings
