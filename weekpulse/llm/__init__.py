"""Preparation of text for language-model training.

Each module holds one operator: it takes a DataFrame of documents (``doc_id``,
``text`` and, where the operator needs them, ``lang`` and ``source``), runs as
Spark jobs, and returns a DataFrame.  ``weekpulse.llm.jobs`` applies each
operator to the tables of a folder.  Columns an operator does not need are
never read, so extra columns with any name are harmless.
"""
