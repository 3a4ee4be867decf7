"""End-to-end batch jobs that read inputs, write outputs and return their main result.

Every job is idempotent: rerunning it, even after an interruption, produces the same output.
"""
