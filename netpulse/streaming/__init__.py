"""Structured Streaming jobs for the session event stream."""
