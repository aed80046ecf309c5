"""Recommendation models. ``recommend`` generates batch recommendations from any combination of them."""
