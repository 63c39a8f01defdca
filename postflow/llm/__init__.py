"""Operators that prepare text for language-model training.

Each module holds one operator as a function from DataFrames to a DataFrame; `queries`
applies them to the stored tables. Nothing else in the package imports this subpackage.
"""
