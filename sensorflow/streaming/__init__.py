"""Checkpointed Structured Streaming runs of the temperature job."""
