-- uses: genre_features, year_features, tfidf_features
-- All content features.
SELECT * FROM genre_features
UNION ALL SELECT * FROM year_features
UNION ALL SELECT movie_id, 'tag__' || term, weight FROM tfidf_features
