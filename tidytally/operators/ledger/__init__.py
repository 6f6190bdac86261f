"""Operators for updating and reporting on expense ledgers and their budgets."""
