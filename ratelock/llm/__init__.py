"""Operators that turn crawled pages and documents into training data for language models.

Nothing else in the library imports this package. Every operator takes DataFrames and reads only the
specified columns, which avoids name collisions with the caller's other columns.
"""
