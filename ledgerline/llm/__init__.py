"""Operators that prepare text corpora for language-model training.

Every module holds one operator as a function on DataFrames, and a job of
``(spark, folder)`` that applies it to a whole table of the folder.
"""
