"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Unless documented otherwise, they preserve all input rows
and columns and add their output columns, overwriting any with the same name. The rest of the
library does not depend on this package.
"""
