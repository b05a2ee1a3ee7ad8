"""Readers: landed tables, CSV folders, relational tables, documents, streams."""
