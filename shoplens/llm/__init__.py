"""Preparation of language-model training data as Spark jobs.

Each module holds one operation on a table of texts (or embeddings, web pages,
conversations); ``jobs`` applies them to a folder of Parquet tables.
"""
