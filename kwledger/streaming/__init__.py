"""Structured Streaming jobs over the drop-folder listing."""
