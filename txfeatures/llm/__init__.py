"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames with its own general interface,
and a job ``(spark, base_dir)`` that applies it to a whole input table.
"""
