"""Structured Streaming jobs that keep derived tables current while logs grow."""
