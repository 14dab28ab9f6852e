"""Structured Streaming jobs over the vote log and the catalogue."""
