"""Structured Streaming syncs and continuously maintained reports."""
