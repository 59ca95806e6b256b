"""Operators for preparing text corpora: filtering, deduplication,
decontamination, secret scanning, mixing, token counting and archiving.

Every module holds one operator with its own interface on DataFrames, and the
job that applies it to the stored tables. Nothing outside this subpackage
depends on it.
"""
