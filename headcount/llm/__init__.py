"""Preparing text for training language models: extraction, filtering, de-duplication,
decontamination, secret scans, scoring and packing of documents into token sequences.

Operators take and return DataFrames; `headcount.llm.jobs` applies them to stored tables.
"""
