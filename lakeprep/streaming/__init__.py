"""Structured Streaming jobs over export lines arriving in received_at order."""
