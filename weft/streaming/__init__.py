"""Structured Streaming helpers: running and windowed aggregations, bounded
rankings, triggers and sinks that survive a restart."""
