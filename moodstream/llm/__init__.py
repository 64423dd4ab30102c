"""Preparing text for training language models, on Spark.

Each module holds one operation over a table of documents or conversations,
with its own general interface; ``jobs`` has the jobs of (spark, tables_dir)
that apply them to whole tables.  Nothing else in the library imports this
subpackage.
"""
