"""Typed scans, loading, committed versioned tables and sinks."""
