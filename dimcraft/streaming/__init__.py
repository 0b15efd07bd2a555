"""Structured Streaming versions of the incremental jobs (file sources, checkpointed sinks)."""
