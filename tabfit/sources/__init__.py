"""Readers for Parquet, CSV and line-oriented text that quarantine invalid lines."""
