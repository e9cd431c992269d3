"""Column expressions: code tables, text rendering and zone-less time arithmetic."""
