"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, each returns one row per input row, including duplicates, with all input
columns plus its output columns. An output column replaces an input column of the same name, and
empty input produces an empty DataFrame with the usual output schema.
"""
