"""Structured Streaming jobs over the flight feed and stored scores."""
