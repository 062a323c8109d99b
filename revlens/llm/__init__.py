"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrames or columns to
DataFrames or columns; ``jobs`` applies them to the tables of a folder.
"""
