-- uses: usable_ratings
-- The usable ratings of the years 1970 to 9999, with their time in UTC.
SELECT *, make_timestamp(rated_at * 1000000) AS moment FROM usable_ratings WHERE rated_at BETWEEN 0 AND 253402300799
