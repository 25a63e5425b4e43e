"""Structured Streaming jobs over the landing stream of survey entries."""
