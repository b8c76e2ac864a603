"""Structured Streaming jobs over arriving identification output."""
