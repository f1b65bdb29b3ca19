"""Reusable DataFrame operators: newest-per-group, ordered merges, graphs, hash search."""
