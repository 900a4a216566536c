"""Operators that turn a raw text corpus into training data for language models.

All operators treat null text as an empty string and replace invalid UTF-8 bytes with U+FFFD.
Text is never truncated. Operators that add columns preserve every input row, including duplicates,
and overwrite input columns of the same name. Empty input produces an empty result.
"""
