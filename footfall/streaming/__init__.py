"""Structured Streaming jobs: the topic loader and the live views."""
