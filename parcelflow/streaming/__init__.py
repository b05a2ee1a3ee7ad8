"""Structured Streaming jobs over the GPS and status subscriptions."""
