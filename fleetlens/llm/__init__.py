"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with ``doc_id`` and ``text`` columns and adds its output columns, returning
one row per input row. Other columns pass through unless an output column with the same name overwrites them.
``queries`` applies the operators to a directory of tables.
"""
