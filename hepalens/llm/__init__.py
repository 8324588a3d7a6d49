"""Preparation of text, web pages and embeddings for language-model training.

Each module holds one operator with a general interface and the job that runs
it over a folder of tables.  Nothing outside this package imports it.
"""
