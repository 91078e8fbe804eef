"""Scoring request validation for all models."""
