"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. All operators follow the same conventions:

- Null text is treated as an empty string, and texts are always processed in full.
- Duplicate rows produce identical results.
- When input columns are passed through, an output column overwrites any with the same name.
- Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""
