"""Preparation of text corpora for language-model training.

Each module holds one operator on a DataFrame of documents, pages or URLs;
``promoscope.llm.queries`` applies them to a folder of Parquet tables.
"""
