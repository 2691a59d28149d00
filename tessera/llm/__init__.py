"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames: language identification,
near-duplicate detection of texts and embeddings, secret and license scans,
toxicity scoring, source mixing, packing, sharding and nearest-neighbour
search. ``jobs`` applies them to a folder of tables.
"""
