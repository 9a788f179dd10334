"""Predefined queries over a data directory containing the exam and loan tables and the logs of earlier runs.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write files take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Where a result can be expressed
in SQL, a constant next to the query holds the equivalent DuckDB SQL, and the tests compare the two.
"""
