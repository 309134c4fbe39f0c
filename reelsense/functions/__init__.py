"""Column expressions shared by the jobs: tokens, terms, hashing, splits."""
