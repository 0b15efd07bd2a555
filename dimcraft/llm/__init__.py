"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own parameters and docstring, and one job
``(spark, source_dir) -> DataFrame`` that applies it to a whole table.
"""
