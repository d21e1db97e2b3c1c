"""Operators that prepare text, web pages and vectors for model training.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables. Nothing outside this subpackage depends on it.
"""
