"""Operators that prepare text, page and embedding tables for model training.

Each module holds one operator as plain functions over DataFrames; ``jobs``
applies them to whole tables. An operator picks the columns it needs by name,
so further columns never disturb it, whatever they are called.
"""
