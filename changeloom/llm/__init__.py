"""Operators that prepare a text corpus for language model training.

Each module contains one operator or helper, and ``queries`` applies the operators to a data
directory. Nothing else in the library imports this package.

A *document* is a row with a ``doc_id`` (long) and a ``text`` (string). Operators read only their
documented columns, so other columns may have any name. Columns added by an operator overwrite
input columns of the same name.
"""
