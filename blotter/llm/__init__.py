"""Text operators for preparing language-model training data.

Each module holds one operator that takes a DataFrame and returns one; ``jobs``
applies them to the tables of a data folder.
"""
