"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns one; ``queries`` applies them to
the stored tables. Null texts count as empty everywhere.
"""
