"""Multi-step jobs that write tables."""
