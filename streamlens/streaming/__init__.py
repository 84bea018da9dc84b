"""Structured Streaming: query runner, micro-batch sinks and stream jobs."""
