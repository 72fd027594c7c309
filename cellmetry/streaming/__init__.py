"""Structured Streaming versions of the cleaning, gating, alignment and run-summary jobs."""
