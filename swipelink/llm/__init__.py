"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator returns all input rows with its output columns added. Output columns
overwrite input columns of the same name, null text is treated as empty, duplicate rows get identical results, and
an empty input produces an empty output. Text is always processed in full, without truncation.

Nothing else in the library depends on this package.
"""
