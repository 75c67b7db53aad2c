"""Structured Streaming jobs over the access-event stream."""
