"""Structured Streaming pipelines over folders of arriving files."""
