"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator: a function from DataFrames to a DataFrame
with its own parameters, and a job function ``(spark, data_dir)`` that applies
it to a whole table and returns one row per document (page, conversation or
piece).  Nothing outside this package depends on it.
"""
