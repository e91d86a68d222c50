"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame of documents with an id and a text column and
works on whole texts; ``murmur.llm.jobs`` applies each to a ``documents`` table.
"""
