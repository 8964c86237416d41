"""Preparing text corpora and conversations for language-model training.

Each module holds one operator on DataFrames; ``jobs`` applies them to a
folder of tables. Nothing outside this subpackage imports it.
"""
