"""Operators that prepare text for training language models.

Tokenising, counting and packing texts, fingerprints and repeats, near
duplicates, toxicity scores, page text, preference pairs, ranked search,
collocations and clusters of vectors.
Each module is one operator; `queries` applies them to whole table folders.
"""
