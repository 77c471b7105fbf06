"""Structured Streaming jobs over arriving indicator realizations."""
