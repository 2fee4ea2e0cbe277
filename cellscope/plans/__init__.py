"""Queries: each takes a session and the folder of line tables and returns a DataFrame."""
