"""Operators that turn raw web text into language-model training data.

Each module holds one operator that takes and returns DataFrames, and a
thin query that applies it to a whole table of a data folder. Nothing in
the rest of the library depends on this subpackage.
"""
