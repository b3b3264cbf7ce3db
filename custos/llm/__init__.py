"""Preparing text corpora for training language models.

Every operator takes a DataFrame of documents and names of its columns, and
returns a DataFrame; :mod:`custos.llm.jobs` applies them to a folder of tables.
"""
