"""Structured Streaming sources, sinks and query lifecycle management. Transformations reuse the batch operators."""
