"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame of documents and names its columns through
parameters; the module docstrings give the method and the result for nulls, empty
texts, ties and repeated rows.  Nothing outside this folder imports it.
"""
