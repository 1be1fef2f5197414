"""Structured Streaming jobs and persisted state for incrementally updating customer features."""
