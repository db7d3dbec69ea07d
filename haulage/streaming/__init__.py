"""Structured Streaming jobs over the status-event feed and the API call log."""
