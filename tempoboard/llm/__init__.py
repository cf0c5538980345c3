"""Corpus preparation for language-model training: filtering, deduplication, mixing and encoding.

Each module implements one DataFrame operator, and ``jobs`` applies them to a directory of tables.
Nothing else in the library depends on this package.

Operators that add columns overwrite input columns of the same name. Operators that only filter or
repeat rows preserve every input column, regardless of its name.
"""
