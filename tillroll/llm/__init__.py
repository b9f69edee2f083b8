"""Preparing text corpora for language models.

Each module holds one job over a table of documents (``doc_id, text, lang,
source, ...``) or web pages: scoring, cleaning, deduplication, decontamination
and mixing. Functions taking ``(spark, sf_dir)`` run a job over the whole table
of a folder; the other functions take DataFrames.
"""
