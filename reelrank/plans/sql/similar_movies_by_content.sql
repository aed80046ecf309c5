-- uses: content_cosines
-- The ten movies most alike in content.
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_movie_id)::INTEGER AS rank,
       similar_movie_id, similarity
FROM content_cosines WHERE round(similarity, 9) > 0
QUALIFY rank <= 10
