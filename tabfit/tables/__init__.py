"""Utilities for storing, joining, indexing and collecting tables safely at any scale."""
