"""Analyses of bicycle rides, mainly the relationship between power and road grade.

An *effort* is one pass over a road segment. Functions that take ``efforts`` expect the schema of
the ``saved_efforts`` table and do not deduplicate rows unless documented otherwise.
"""
