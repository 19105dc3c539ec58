"""Corpus preparation for language-model training: filters, deduplication, packing, formatting and scoring.

Every module holds one operator with a ``DataFrame -> DataFrame`` interface and
the job that applies it to a folder of tables.
"""
