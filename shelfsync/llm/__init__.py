"""Preparation of language-model training data: filtering, deduplication, scanning, encoding.

Every module takes DataFrames and returns DataFrames; ``corpus_pipeline.py`` at the top of the
repository chains five of them over a document table.
"""
