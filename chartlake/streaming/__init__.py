"""Structured Streaming jobs that keep bronze, silver and gold tables current."""
