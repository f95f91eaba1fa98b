"""Readers for raw text files, line tables and typed lake tables."""
