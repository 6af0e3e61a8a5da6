"""Operators for preparing text corpora for language-model training.

Each module is one operator over DataFrames; `queries` applies them with
their production settings to the stored tables."""
