"""Operators that prepare a text corpus for training language models.

Cleaning: ``html_text``, ``quality``, ``toxicity``, ``secret_scan``, ``licenses``.
Deduplication: ``exact_dedup``, ``near_dedup``.
Mixing and tokenization: ``mixing``, ``bpe``, ``token_counts``.

Each operator takes and returns DataFrames; ``jobs`` applies them to a directory of input tables. Nothing else in the
library depends on this package.
"""
