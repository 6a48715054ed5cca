"""Operators that prepare a text corpus for training a language model.

Inputs must have `doc_id` and `text` columns. Unless documented otherwise, null text is treated as empty, a null
`doc_id` is passed through, duplicate rows count once per occurrence, other columns are ignored regardless of name,
and empty input produces empty output. Functions that filter documents preserve the input columns.
"""
