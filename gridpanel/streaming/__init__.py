"""Structured Streaming jobs with checkpointed, replay-safe sinks."""
