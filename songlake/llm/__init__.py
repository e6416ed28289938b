"""Operators that prepare text corpora for language-model training.

Each module holds one operator that works on any DataFrame with the named
columns; ``queries`` applies the operators to the lake's tables.
"""
