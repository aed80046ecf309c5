"""DataFrame transformations: cleaning, splits, features, similarity, factorization and ranking."""
