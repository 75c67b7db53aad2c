"""Operators that prepare a text corpus for language-model training.

Each module holds one operator as a ``DataFrame -> DataFrame`` function:
decontamination, near-duplicate groups of texts and of vectors, repeated
passages, periodic runs of words, fingerprints, personal data, quality,
language-model scores, source mixing, sharding, URL filters and the prefix trie
of conversations. ``jobs`` applies them to a data set folder.
"""
