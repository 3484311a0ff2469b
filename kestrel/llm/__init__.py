"""Operators for preparing language-model training corpora.

Each module takes and returns DataFrames over a ``documents`` table
(``doc_id``, ``text``, ``source``, ...); ``corpus_pipeline.py`` chains five of
them into one cleaning and tokenising run.
"""
