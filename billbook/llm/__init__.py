"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents or pages; ``queries``
applies them to a folder of tables. Nothing outside this subpackage needs it.
"""
