"""Structured Streaming implementations of the table operators."""
