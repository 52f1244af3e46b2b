"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames and the job that applies it to
the `documents`, `pages` or `embeddings` table of a data folder. Nothing else
in the library imports this subpackage.
"""
