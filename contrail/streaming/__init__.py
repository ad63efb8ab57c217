"""Structured Streaming jobs over the flight message stream and flight text file streams."""
