-- uses: usable_ratings
-- How often each rating is given.
SELECT rating, count(*) AS rating_count, 100 * count(*) / sum(count(*)) OVER () AS percent
FROM usable_ratings GROUP BY rating
