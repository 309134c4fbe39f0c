"""reelsense: movie-review sentiment analytics on Spark.

Raw review files are turned into corpora, tokens, TF-IDF and document vectors,
boosted with a polarity lexicon, classified with logistic regression and an L1
linear SVM, clustered with k-means, Gaussian mixtures and topic models, and
evaluated -- all as DataFrame jobs that Spark plans, partitions and shuffles.
"""

__version__ = "0.1.0"
