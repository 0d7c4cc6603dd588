"""Operators that prepare text corpora for language-model training.

Each module holds one operator and the job that applies it to the landed
tables.  Nothing outside this package depends on it.
"""
