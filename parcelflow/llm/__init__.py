"""Operators and queries that turn raw documents and pages into training data."""
