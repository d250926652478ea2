"""Preparation of language-model training text: filters, packing, scoring.

Each module holds one operator with a general DataFrame interface;
``queries`` applies them to a folder with the tables ``documents``,
``labels``, ``benchmark`` and ``pages``.
"""
