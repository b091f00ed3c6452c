"""Structured Streaming jobs over the contact API's responses."""
