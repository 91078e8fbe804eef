"""Median home value prediction for census tracts."""
