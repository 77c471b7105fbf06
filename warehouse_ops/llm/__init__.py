"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames; ``jobs.py``
applies them to a folder of Parquet tables. Nothing else in the library imports this
subpackage.
"""
