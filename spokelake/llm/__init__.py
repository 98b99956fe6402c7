"""Operators that turn a text corpus into training data for language models.

Each takes a DataFrame and reads only its documented columns, so other columns can have any name.
``queries`` applies them to a directory of tables. Nothing else in the library depends on this package.
"""
