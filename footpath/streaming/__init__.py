"""Structured Streaming versions of the KPIs, dwell time and the next-place model."""
