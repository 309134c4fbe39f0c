"""Preparing text collections for language-model training: filtering, removal of
copies and repeats, secret scans, page extraction, mixing and sharding."""
