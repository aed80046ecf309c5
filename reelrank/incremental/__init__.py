"""Incremental updates to stored ratings, movie statistics and recommendation lists between full runs."""
