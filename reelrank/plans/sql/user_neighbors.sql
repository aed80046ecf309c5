-- uses: ranked_neighbors
-- Each user's 30 most similar users.
SELECT * FROM ranked_neighbors WHERE rank <= 30
