"""``pyspark.ml`` pipeline stages for cleaning, deriving and encoding features."""
