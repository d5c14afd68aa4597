"""Operators that turn a corpus of documents into training data for language models.

Each module holds one operator with a general interface, and a ``*_job(spark, source_dir)``
that applies it to a whole export. Nothing outside this subpackage depends on it.
"""
