"""Operators that turn a raw corpus into training data for language models.

Documents have ``doc_id`` and ``text`` columns, pages have ``page_id`` and ``url``, and vectors have
``vec_id`` and ``embedding``. IDs are integers. Each operator reads only the columns listed in its
docstring, so extra columns never affect it, regardless of their names.

Nothing else in the library depends on this package.
"""
