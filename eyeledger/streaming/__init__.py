"""Structured Streaming jobs over the booking export."""
