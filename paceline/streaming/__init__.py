"""Structured Streaming jobs that incrementally update their output tables.

Data from devices and extracts can arrive days late, duplicated and out of order, so the jobs use no
watermarks: late rows are never dropped, and results do not depend on micro-batch boundaries.
"""
