"""Operators that prepare text for training language models: quality and toxicity
scores, near-duplicate groups, test-set decontamination, licence and secret scans,
language-model scores, main-text extraction and packing into training sequences.
"""
