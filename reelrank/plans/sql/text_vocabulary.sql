-- uses: term_occurrences, catalog_movies
-- The 300 most frequent terms.
SELECT term, sum(occurrences)::BIGINT AS term_count, count(*) AS movie_count,
       1 + ln((1 + (SELECT count(*) FROM catalog_movies)) / (1 + count(*))) AS idf
FROM term_occurrences
GROUP BY term
ORDER BY term_count DESC, term
LIMIT 300
