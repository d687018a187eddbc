"""Operators that clean, filter, deduplicate and mix text for training language models."""
