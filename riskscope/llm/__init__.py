"""Preparing documents for language-model training.

Every operator takes a DataFrame of documents (or pages) and returns one; the function named
for a query applies it to the ``documents`` or ``pages`` table of a folder.
"""
