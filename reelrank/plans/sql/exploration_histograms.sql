-- uses: usable_ratings
-- Four equal-width histograms.
WITH samples AS (
    SELECT 'rating' AS histogram, 10 AS bins, rating AS value FROM usable_ratings
    UNION ALL SELECT 'user_activity', 50, count(*) FROM usable_ratings GROUP BY user_id
    UNION ALL SELECT 'user_activity_log', 50, ln(1 + count(*)) FROM usable_ratings GROUP BY user_id
    UNION ALL SELECT 'movie_popularity', 50, count(*) FROM usable_ratings GROUP BY movie_id
),
axes AS (
    SELECT histogram, bins, min(value) - if(min(value) = max(value), 0.5, 0) AS start,
           if(min(value) = max(value), 1, max(value) - min(value)) / bins AS width
    FROM samples GROUP BY histogram, bins
),
filled AS (
    SELECT histogram, least(floor(round((value - start) / width, 9)), bins - 1)::INTEGER AS bin, count(*) AS frequency
    FROM samples JOIN axes USING (histogram, bins) GROUP BY ALL
)
SELECT histogram, bin, round(start + bin * width, 9) AS lower_edge, round(start + (bin + 1) * width, 9) AS upper_edge,
       coalesce(frequency, 0) AS frequency
FROM (SELECT *, unnest(range(bins))::INTEGER AS bin FROM axes) LEFT JOIN filled USING (histogram, bin)
