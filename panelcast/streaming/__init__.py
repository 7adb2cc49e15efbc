"""Structured Streaming jobs that keep the current observations and weekly statistics up to date."""
