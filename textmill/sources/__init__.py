"""Readers for line tables and text files; writers for text lines and tables."""
