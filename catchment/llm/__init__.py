"""Corpus operators: preparing text documents for language-model training.

Every operator takes a DataFrame with a key and a text column and returns a DataFrame.
``queries`` applies them to a ``documents`` table.
"""
