"""Corpus preparation for language-model training: archive, filter, deduplicate, decontaminate and pack.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless documented otherwise,
they return one row per input row with their output columns appended, replacing any input columns of the same name.
Null text is treated as empty, texts are not truncated, and empty input produces empty output.
"""
