"""Operators that prepare text collections for training language models.

Each module takes and returns DataFrames and names the columns it reads, so the
operators compose; ``jobs`` applies them to whole tables.
"""
