"""setfold: Jaccard k-means over item sets, and the preparation of those sets, on Spark DataFrames."""
