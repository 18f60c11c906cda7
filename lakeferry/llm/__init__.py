"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents or conversations.
``jobs`` applies them to a folder of tables.  Operators pack the caller's
columns into one ``doc`` column next to their own results, so no column name
of the input can clash with theirs.
"""
