"""Structured Streaming versions of the edge, index and venue-count jobs."""
