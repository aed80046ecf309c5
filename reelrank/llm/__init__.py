"""Text corpus preparation for language model training: filtering, deduplication, scanning, mixing and tokenization.

Operators take DataFrames and read only the columns they require, so extra columns never cause conflicts.
``jobs`` runs each operator on stored tables. Nothing outside this package depends on it.
"""
