"""Structured Streaming jobs. Each resumes after a restart without losing or double-counting rows."""
