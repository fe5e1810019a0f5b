"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``, ``source`` and any
further columns) and most have a short function of (spark, folder) that applies it to the stored table with
production settings.
"""
