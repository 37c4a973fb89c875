"""Operators for preparing language-model training data.

Each module holds one operator as a function on DataFrames; ``queries`` applies
them to whole tables. Nothing else in the library imports this package.
"""
