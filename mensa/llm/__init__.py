"""Operators for preparing text corpora: scoring, de-duplication, scanning and tokenising documents."""
