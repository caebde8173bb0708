"""Corpus operators for preparing text to train language models on.

Filtering, near-duplicate detection, mixing, tokenising, search and output of
training data, each as a DataFrame -> DataFrame function. Nothing else in
honeylake depends on this package.
"""
