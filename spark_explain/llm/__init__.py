"""Operators that turn raw pages and documents into training data for language models.

Nothing else in the library imports this package. ``queries`` applies its operators to the corpus tables.
"""
