-- uses: rated_catalog
-- How often each word and word pair occurs in each movie's text.
WITH words AS (
    SELECT movie_id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place
    FROM (
        SELECT movie_id,
               regexp_extract_all(lower(concat_ws(' ', clean_title, genres, tag_text)), '[\p{L}\p{N}_]{2,}') AS tokens
        FROM rated_catalog
    )
),
kept AS (
    SELECT movie_id, word, lag(word) OVER (PARTITION BY movie_id ORDER BY place) || ' ' || word AS pair
    FROM words ANTI JOIN stop_words USING (word)
)
SELECT movie_id, term, count(*) AS occurrences
FROM (SELECT movie_id, unnest([word, pair]) AS term FROM kept)
WHERE term IS NOT NULL
GROUP BY movie_id, term
