"""Structured Streaming building blocks. The jobs that use them are in ``jobs``."""
