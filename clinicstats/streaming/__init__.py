"""Structured Streaming jobs over the registration feed and clinic uploads."""
