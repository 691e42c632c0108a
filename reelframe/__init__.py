"""reelframe: media-catalog analytics as Spark DataFrame operators.

The library cleans and profiles a raw catalog of titles, computes exploratory
and business aggregates, recommends similar titles by TF-IDF cosine
similarity, forecasts yearly release trends and trains, compares and applies
movie-versus-show classifiers.  Every operator takes and returns Spark
DataFrames, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
