"""Reusable relational operators: top-k, shares, change parsing and change application."""
