"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame of documents (``doc_id``, ``text``, ``lang``,
``source``, …) and returns a DataFrame; nothing else in the library imports
this subpackage.
"""
