"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions over DataFrames or columns, and the job that
runs it over a folder of corpus tables. Nothing outside this subpackage imports it.
"""
