"""Reusable DataFrame transformations that do not read files or write reports."""
