"""Structured Streaming jobs over the request feeds and the ticket table."""
