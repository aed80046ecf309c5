-- uses: served_ranks, catalog_movies, unit_content
-- One minus the mean pairwise content cosine of each logged list.
WITH sizes AS (
    SELECT recommender, user_id, count(title)::INTEGER AS known_movies
    FROM served_ranks LEFT JOIN catalog_movies USING (movie_id) GROUP BY ALL
),
entries AS (SELECT * FROM served_ranks JOIN unit_content USING (movie_id)),
sums AS (
    SELECT recommender, user_id, sum(a.value * b.value) AS cosines
    FROM entries a JOIN entries b USING (recommender, user_id, feature) WHERE a.rank < b.rank GROUP BY ALL
)
SELECT recommender, user_id, known_movies,
       if(known_movies < 2, 0, round(1 - coalesce(cosines, 0) / (known_movies * (known_movies - 1) / 2), 9))
           AS diversity
FROM sizes LEFT JOIN sums USING (recommender, user_id)
