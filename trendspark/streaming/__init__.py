"""Structured Streaming jobs over raw deliveries read as a file stream."""
