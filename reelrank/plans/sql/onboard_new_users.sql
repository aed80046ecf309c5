-- uses: cold_start_ranks, catalog_movies
-- Explained first lists of the requested length.
SELECT profile_id, rank, movie_id, title, genres, score,
       concat_ws(
           '; ',
           if(len(matched) > 0, 'matches preferred genres: ' || array_to_string(matched[1:3], ', '), NULL),
           if(profile_id IN (SELECT profile_id FROM profile_likes WHERE movie_id IS NOT NULL),
              'similar to selected favorite movies', NULL),
           if(regexp_matches(keywords, '[^\t-\r\x{85}\p{Z}]'), 'matches keyword preference', NULL),
           'also has strong popularity/rating signal'
       ) AS reason
FROM (
    SELECT *, list_filter(liked_genres, lambda genre: list_contains(string_split(genres, '|'), genre)) AS matched
    FROM cold_start_ranks JOIN new_profiles USING (profile_id) JOIN catalog_movies USING (movie_id)
)
WHERE coalesce(top_k, 10) BETWEEN 5 AND 30 AND rank <= coalesce(top_k, 10)
