"""Structured Streaming wrappers that keep the batch jobs' results current."""
