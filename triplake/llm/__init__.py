"""Operators that prepare text corpora for language-model training.

Each operator takes DataFrames and returns a DataFrame; the work inside a
task runs on flat numpy arrays over many texts at once. ``jobs`` applies each
operator to the tables of a folder.
"""
