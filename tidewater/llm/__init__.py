"""Operators that turn a document corpus into training data for language models.

Every operator takes a DataFrame and column names and returns a DataFrame.
Rules that hold for all of them, unless a docstring says otherwise:

* only the named columns are read, so further columns with any name are allowed;
* a null text counts as an empty text;
* repeated rows each get their own result row;
* an empty table gives an empty result with the same columns.
"""
