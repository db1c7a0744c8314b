"""Preparing text corpora for training language models.

Each module holds one operator on DataFrames; ``queries`` holds ready-made jobs
taking ``(spark, data_dir)``.  Nothing else in the library imports this package.
"""
