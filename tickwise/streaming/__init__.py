"""Structured Streaming jobs over the live trade feed and the campaign polls."""
