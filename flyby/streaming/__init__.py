"""Structured Streaming jobs driven by newly landed feed payloads."""
