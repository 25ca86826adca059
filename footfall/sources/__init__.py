"""Data sources and sinks: topics, the message format and stored tables."""
