"""Analyses of GPS recordings.

Functions take *points*: a DataFrame with ``activity``, ``point_time``, ``lat``, ``lon``, ``ele``,
``hr`` and ``cad`` columns. Rows may be unordered and may contain duplicates.
"""
