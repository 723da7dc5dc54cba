"""Reusable DataFrame operators: de-duplication, top-k, semi joins, record shaping."""
