-- uses: catalog_movies
-- The decade indicator and the recency score.
WITH dated AS (
    SELECT movie_id, release_year, min(release_year) OVER () AS earliest, max(release_year) OVER () AS latest
    FROM catalog_movies WHERE release_year IS NOT NULL
)
SELECT movie_id, 'decade__' || (release_year // 10 * 10) || 's' AS feature, 1::DOUBLE AS value FROM dated
UNION ALL
SELECT movie_id, 'recency_score', (release_year - earliest) / greatest(latest - earliest, 1)
FROM dated WHERE release_year > earliest
