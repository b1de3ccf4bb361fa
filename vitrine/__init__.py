"""vitrine: a Spark-native retail recommendation data engine.

The package turns raw catalogue, customer, image and purchase feeds into a
cleaned interaction table, splits it by time, builds user and item features,
trains a two-tower retrieval model, serves top-k recommendations and lets an
analyst filter and search the predictions by vector similarity.  Everything
is expressed with DataFrames, Spark SQL functions and Structured Streaming so
that the same code runs on a laptop and on a large cluster.

Layout:
  functions/   Column-level helpers (parsing, URLs, vectors, ...)
  sources/     Feeds, topics, decoders, JDBC and Parquet storage
  operators/   DataFrame-to-DataFrame building blocks (joins, features, model)
  streaming/   Continuous twins of the batch ingest chain
  plans/       Whole jobs that read a data folder and return a DataFrame
"""

__version__ = "0.1.0"
