"""Operators that prepare a text corpus for training language models.

Each module holds one operator as functions of DataFrames; ``jobs`` applies them to a folder of
tables.  Nothing outside this package imports it.
"""
