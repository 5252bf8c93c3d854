"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator takes a DataFrame with ``doc_id`` and ``text`` and returns one row per
input row, so duplicates are preserved and empty input produces empty output. Null text is treated as an empty
string. Other columns pass through, unless an output column of the same name overwrites them.

Documents are always processed in full. Each task holds a few megabytes of text in memory at a time, or a single
document if that is larger.
"""
