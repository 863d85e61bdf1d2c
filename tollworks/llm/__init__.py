"""Operators for preparing large text corpora for language-model training.

Each module holds one operator: a function of DataFrames with its own parameters, and a
function of (spark, root) that applies it to a whole input table.  Nothing else in the
library depends on this subpackage.
"""
