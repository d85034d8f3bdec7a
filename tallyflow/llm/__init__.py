"""Operators that prepare text for training language models.

Unless documented otherwise, they take DataFrames with ``doc_id`` and ``text`` columns. Each operator
selects its required columns first, so extra columns cannot cause name collisions. The rest of
tallyflow does not depend on this package.
"""
