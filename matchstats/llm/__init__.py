"""Preparation of text corpora for training language models.

Every module holds one operation on whole tables of documents, vectors or web
pages; :mod:`matchstats.llm.jobs` runs each of them on a data folder.
"""
