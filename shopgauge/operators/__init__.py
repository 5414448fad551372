"""Metrics implemented as DataFrame transformations.

Operators read no files and compose with ``DataFrame.transform``. Monetary values stay exact
decimals, strings are compared exactly, and results are unsorted unless ``ordered=True`` is passed.
"""
