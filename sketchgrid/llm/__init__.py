"""Operators for preparing large text corpora for language-model training.

Each module holds one operator with its own general interface; ``jobs``
applies them to a folder of Parquet tables.
"""
