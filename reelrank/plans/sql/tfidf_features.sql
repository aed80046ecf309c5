-- uses: term_occurrences, text_vocabulary
-- TF-IDF weights of unit length.
SELECT movie_id, term, occurrences,
       occurrences * idf / sqrt(sum(pow(occurrences * idf, 2)) OVER (PARTITION BY movie_id)) AS weight
FROM term_occurrences JOIN text_vocabulary USING (term)
