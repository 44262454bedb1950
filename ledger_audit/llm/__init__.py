"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Unless documented otherwise, null text is
treated as empty, duplicate rows are processed independently, empty input gives empty output, other
columns pass through, and an output column replaces an input column of the same name.
"""
