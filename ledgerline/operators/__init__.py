"""Reusable DataFrame operators: line joins, distributed ranking, hashed random draws."""
