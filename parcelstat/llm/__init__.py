"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface; `jobs` applies
them with production settings to a folder of tables.
"""
