"""Readers for stored tables, landed feeds and uploads."""
