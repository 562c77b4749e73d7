"""Shared helpers for corpus operators: word tokenization, skewed joins and intermediate tables."""
