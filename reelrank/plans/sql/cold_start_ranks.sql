-- uses: rated_catalog, movie_genres, content_features, unit_content, movie_popularity
-- The 30 best movies of every new profile, with the parts of their scores.
WITH picks AS (SELECT * FROM profile_likes SEMI JOIN rated_catalog USING (movie_id)),
genre_matches AS (
    SELECT profile_id, movie_id, count(*) AS genre_matches
    FROM (SELECT profile_id, unnest(liked_genres) AS genre FROM new_profiles)
    JOIN (SELECT DISTINCT movie_id, genre FROM movie_genres) USING (genre)
    GROUP BY ALL
),
tastes AS (
    SELECT profile_id, feature, total / sqrt(sum(total * total) OVER (PARTITION BY profile_id)) AS value
    FROM (
        SELECT profile_id, feature, sum(value) AS total FROM picks JOIN content_features USING (movie_id) GROUP BY ALL
    )
),
cosines AS (
    SELECT profile_id, movie_id, sum(t.value * m.value) AS cosine
    FROM tastes t JOIN unit_content m USING (feature) GROUP BY ALL
),
word_matches AS (
    SELECT profile_id, movie_id, count(*) AS word_matches
    FROM (
        SELECT DISTINCT profile_id, unnest(regexp_extract_all(lower(keywords), '[^\t-\r\x{85}\p{Z}]+')) AS word
        FROM new_profiles
    )
    JOIN (SELECT movie_id, lower(concat_ws(' ', title, genres, tag_text)) AS text FROM rated_catalog)
        ON contains(text, word)
    GROUP BY ALL
),
raw_parts AS (
    SELECT profile_id, movie_id, weighted_rating AS p, coalesce(genre_matches, 0) AS g, coalesce(word_matches, 0) AS w,
           coalesce(cosine, 0) AS cosine, picked IS NOT NULL AS picked
    FROM (SELECT profile_id, movie_id, weighted_rating FROM new_profiles, movie_popularity)
    LEFT JOIN genre_matches USING (profile_id, movie_id)
    LEFT JOIN cosines USING (profile_id, movie_id)
    LEFT JOIN word_matches USING (profile_id, movie_id)
    LEFT JOIN (SELECT DISTINCT *, true AS picked FROM picks) USING (profile_id, movie_id)
),
parts AS (
    SELECT profile_id, movie_id,
           if(picked, 0, coalesce((g - min(g) OVER s) / nullif(max(g) OVER s - min(g) OVER s, 0), 0)) AS genre_part,
           if(picked, 0, cosine) AS liked_part,
           coalesce((w - min(w) OVER s) / nullif(max(w) OVER s - min(w) OVER s, 0), 0) AS keyword_part,
           0.35 * coalesce((p - min(p) OVER s) / nullif(max(p) OVER s - min(p) OVER s, 0), 0) AS popularity_part
    FROM raw_parts WINDOW s AS (PARTITION BY profile_id)
)
SELECT profile_id, row_number() OVER (PARTITION BY profile_id ORDER BY round(score, 9) DESC, movie_id)::INTEGER AS rank,
       movie_id, score, genre_part, liked_part, keyword_part, popularity_part
FROM (SELECT *, genre_part + liked_part + keyword_part + popularity_part AS score FROM parts)
QUALIFY rank <= 30
