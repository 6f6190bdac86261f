"""Structured Streaming jobs that incrementally update the ledger and cleaning tables."""
