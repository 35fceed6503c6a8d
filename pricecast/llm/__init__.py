"""Preparing text corpora for language-model training: one module per operation.

Operators take and return DataFrames and keep the columns they do not change.  Nothing
else in the library imports this subpackage.
"""
