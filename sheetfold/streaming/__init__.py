"""Structured Streaming jobs that keep the staged rows and weekly outputs current as files land."""
