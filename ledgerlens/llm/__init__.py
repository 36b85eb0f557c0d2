"""Operators that prepare text for language-model training.

Each module holds one operator over a table of documents or vectors; `queries` applies them to a folder
of tables and derives compact result columns. The rest of the library does not depend on this package.
"""
