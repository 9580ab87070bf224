"""Operators that turn a table of documents into training data for language models.

The input must have an integer ``doc_id`` column and a ``text`` column, and may have others. Unless documented
otherwise, an operator returns one row per input row with its output columns added, replacing input columns of the
same name. Null text is treated as an empty string, and empty input produces empty output.
"""
