"""Cleaning stages that convert a raw table into numeric features.

Every stage takes ``order``: the columns that identify each row's position in its source. They define
the row ordering and are never treated as data columns.
"""
