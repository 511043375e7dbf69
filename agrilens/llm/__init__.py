"""Preparing text for language-model training: filtering, de-duplication, tokens and shards.

Every operator takes DataFrames with a ``doc_id`` and a ``text`` column (further
columns are allowed and never read) and returns a DataFrame; ``jobs`` holds them
as functions of a session and a folder of tables.
"""
