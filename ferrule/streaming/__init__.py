"""Structured Streaming helpers: event-time windows, restart-safe sinks, stream jobs."""
