"""Structured Streaming: job execution, event time, joins, ordered state and materialised views."""
