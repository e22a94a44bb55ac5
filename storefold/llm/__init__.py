"""Operators that prepare text, web pages, vectors and chats for training language models.

Nothing else in the package imports this subpackage. Each module holds one
operator over DataFrames; :mod:`storefold.llm.queries` applies them to whole
tables.
"""
