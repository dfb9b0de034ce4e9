"""Operators that prepare a text corpus for training language models.

Documents have ``doc_id`` and ``text`` columns; pages have ``page_id``, ``url`` and ``html``.
Each operator reads only its documented columns, so extra input columns never collide with its
internal ones. Unless noted otherwise, operators treat null text as empty, return one row per input
row (including rows with null or duplicate ids), and return no rows for empty input.
"""
