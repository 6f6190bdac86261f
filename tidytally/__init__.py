"""Spark jobs for expense ledgers, budgets and data cleaning."""

__version__ = "0.1.0"
