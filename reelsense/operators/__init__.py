"""DataFrame operators: term statistics, lexicon boosting, scoring, clustering, metrics."""
