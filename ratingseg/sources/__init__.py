"""Readers for the rating, user and movie tables in every supported layout."""
