"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions from DataFrame to DataFrame (or
to a small fitted model); ``jobs`` applies them to whole tables.
"""
