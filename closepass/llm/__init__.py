"""Preparing text corpora for training language models: cleaning, de-duplication, search,
mixing, packing and chat formatting. Nothing else in the library depends on it."""
