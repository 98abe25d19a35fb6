"""Operators that turn raw documents, pages and conversations into a training corpus.

The rest of the library does not depend on this package.
"""
