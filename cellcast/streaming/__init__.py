"""Structured Streaming jobs over the card change log and coordinate feed."""
