"""Operators that prepare text for training language models: cleaning, de-duplication,
classification, mixing, packing and scoring of documents.

Each module holds one operator. ``jobs`` runs each operator over a table of documents.
"""
