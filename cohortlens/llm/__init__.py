"""Operators for preparing language-model training text at scale.

Each module holds one operator over a table of documents or vectors. Nothing
else in the library depends on this subpackage.
"""
