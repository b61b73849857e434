"""Structured Streaming versions of the feed, article and incident jobs."""
