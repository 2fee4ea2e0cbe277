"""Readers of raw line tables and dictionaries, and the text writers."""
