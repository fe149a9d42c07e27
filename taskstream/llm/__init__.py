"""Preparing language-model training data: filters, de-duplication, search, archives, mixing and packing.

Each module holds one operator as a function on DataFrames. ``queries`` applies the operators to
the tables of a folder. Nothing else in the library imports this package.
"""
