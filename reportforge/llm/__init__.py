"""Preparation of language-model training data: chat formatting, packing,
deduplication, licence scans, token files, quality rules, page text and mixing.

Each module holds one operator that takes and returns DataFrames;
``queries`` applies them to whole tables.
"""
