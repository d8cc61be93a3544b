"""Batch jobs, grouped by topic.

Each job takes a SparkSession and a data directory and returns a DataFrame. Its transformation logic is in a
separate function over DataFrames, and many jobs have a reference ``.sql`` query that the tests compare against.
"""
