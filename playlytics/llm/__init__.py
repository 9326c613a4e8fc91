"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. *Documents* are rows with an integer ``doc_id`` and a
``text``. A *word* is a sequence of characters other than ASCII whitespace. The ``queries`` module
applies each operator to the tables in a folder.
"""
