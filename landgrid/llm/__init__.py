"""Operators that turn a table of documents into training data for language models.

Each module holds one operator: a function of DataFrames for composing, and a
``run_*`` function of ``(spark, tables_dir)`` that applies it to the stored
``documents``. Texts are read whole, a null text counts as an empty one, and
columns an operator does not need are left alone.
"""
