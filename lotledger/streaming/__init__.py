"""Structured Streaming jobs over the pick feed."""
