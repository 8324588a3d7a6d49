"""Structured Streaming jobs: scoring messages, live KPIs and the recent-message buffer."""
