"""Preparation of text corpora for training language models.

Operators that clean, de-duplicate, classify and tokenise a corpus of documents
or web pages.  Each module holds one operator as a function from DataFrames to
a DataFrame; ``revel.llm.queries`` applies them to a folder of tables.
"""
