"""Text corpus preprocessing for language model training.

The operators take *documents*: a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, null text is treated as empty, rows with a null ``doc_id`` are dropped, other
columns are ignored regardless of their names, and empty input produces an empty result.

Nothing outside this subpackage depends on it.
"""
