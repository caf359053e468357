"""Structured Streaming jobs over arriving prescribing rows."""
