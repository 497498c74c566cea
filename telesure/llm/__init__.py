"""Preparation of text and embedding corpora for model training.

One module per operator; ``jobs`` applies them to a folder of tables.
"""
