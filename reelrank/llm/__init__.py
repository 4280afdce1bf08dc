"""Text corpus preprocessing for language model training.

Each operator is a module whose functions take and return DataFrames. All follow these conventions:

- Each input row, including duplicates, produces one output row unless documented otherwise.
- Input columns are preserved, but an output column overwrites an input column of the same name.
- Null text is treated as an empty string. Null ids sort last.
- Results are independent of the input partitioning.
"""
