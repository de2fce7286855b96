"""Structured Streaming jobs over report rows that arrive over time."""
