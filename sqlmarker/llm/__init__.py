"""Preparation of training text: language, duplicates, contamination, tokens and chat formats."""
