"""Text corpus preprocessing for language model training: extract, filter, deduplicate and pack.

Nothing else in the library imports this subpackage. `queries` applies each operator to a directory
of input tables; the operators themselves take and return DataFrames or columns.
"""
