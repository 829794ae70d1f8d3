"""Operators that prepare text corpora and embeddings for model training.

Every operator takes and returns DataFrames; ``jobs`` applies them to the tables
of a folder. Rows are told apart by their id; a NULL id sorts before all others,
and rows that share an id are handled each by its own text.
"""
