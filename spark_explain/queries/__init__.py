"""Predefined queries over the bundled datasets.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables also take ``output``,
which defaults to a new directory under ``spark.checkpoint.dir``.
"""
