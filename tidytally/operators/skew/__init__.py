"""Skew-aware window functions and joins that keep tasks balanced when one key dominates."""
