"""Structured Streaming jobs over arriving reports and corrections."""
