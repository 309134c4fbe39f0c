"""Structured Streaming jobs over a landing folder of review-file listings."""
