"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. All operators follow these conventions:

- Null text is treated as an empty string. Texts are always processed in full.
- Words are delimited by ASCII whitespace.
- Operators that add columns preserve all rows and other columns, including duplicates and nulls.
  An input column with the same name as an added column is overwritten.
- Results do not depend on partitioning. Intermediate tables go to ``spark.checkpoint.dir``.
"""
