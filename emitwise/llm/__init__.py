"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general interface (DataFrames, column names and
paths as arguments) and a ``*_job`` function that applies it to the whole
``documents`` or ``pages`` table of a folder.

A null text counts as empty everywhere, only the named columns of an input are read,
and an empty table gives an empty result unless a docstring says otherwise.
"""
