-- uses: cold_start_ranks
-- The ten best movies of every new profile.
SELECT * FROM cold_start_ranks WHERE rank <= 10
