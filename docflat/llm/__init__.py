"""Operators that turn raw text into training data.

One module per operator: language identification, line templates, near
duplicates, source mixing, byte-level BPE, personal data, quality rules,
sharding, exact nearest neighbours and chat formatting.  ``queries`` applies
each of them to a folder of tables.
"""
