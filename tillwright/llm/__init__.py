"""Preparing text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames.  The functions in
:mod:`tillwright.llm.queries` run them on a folder of Parquet tables.

Common to all operators: a document is a row with a unique ``doc_id`` and
a ``text``; a NULL text counts as an empty one, texts are always read
whole, columns an operator does not need are ignored whatever their
names, and empty tables give empty results.
"""
