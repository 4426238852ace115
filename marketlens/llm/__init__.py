"""Operators that prepare a text corpus for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``); ``queries`` applies each of them to the
``documents`` table of a folder.
"""
