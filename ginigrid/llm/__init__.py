"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. A corpus has an integer ``doc_id`` column and a ``text``
column. Other columns pass through regardless of their names, except that an operator's documented
output columns overwrite existing columns of the same name. No other part of the library depends on
this package.
"""
