"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general interface; :mod:`polymask.llm.jobs` applies them to
whole tables. Nothing else in the library depends on this package.
"""
