"""Readers and writers: review-file listings, JSON lines, lexicon, LIBSVM, Parquet, text."""
