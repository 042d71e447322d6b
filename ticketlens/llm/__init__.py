"""Operators that prepare large text collections for training language models.

Each module holds one operator, working on any DataFrame with a text column;
``jobs`` applies them with production settings to the stored tables. Nothing
else in the library imports this subpackage.
"""
