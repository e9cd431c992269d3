"""Structured Streaming jobs over trace exports and reported run results."""
