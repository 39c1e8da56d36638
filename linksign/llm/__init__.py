"""Operators for preparing and scoring training text at scale.

Each module holds one operator with its own general interface; ``jobs`` runs
them over a folder of tables.  Nothing else in the library imports this
subpackage.
"""
